SELECT make_timestamp((ts // 3600 * 3600) * 1000000) AS window_start, make_timestamp((ts // 3600 * 3600 + 3600) * 1000000) AS window_end, ip,
       count(*) AS failures, count(DISTINCT user_id) AS users
FROM login_log WHERE event_type = 'fail' AND ip IS NOT NULL GROUP BY ALL
