SELECT DISTINCT seq, user_id, item_id, category_id, behavior, make_timestamp((ts) * 1000000) AS event_time FROM user_behavior
