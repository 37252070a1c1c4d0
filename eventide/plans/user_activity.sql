SELECT DISTINCT 'behavior' AS source, seq, user_id, make_timestamp((ts) * 1000000) AS event_time, behavior AS action FROM user_behavior
UNION ALL SELECT DISTINCT 'ad_click', seq, user_id, make_timestamp((ts) * 1000000), 'click' FROM ad_click_log
UNION ALL SELECT 'login', seq, user_id, make_timestamp((ts) * 1000000), event_type FROM login_log
UNION ALL SELECT 'marketing', seq, user_id, make_timestamp(ts * 1000), behavior FROM marketing_events
