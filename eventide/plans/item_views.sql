WITH views AS (SELECT DISTINCT seq, item_id, ts FROM user_behavior WHERE behavior = 'pv')
SELECT make_timestamp(((ts // 180 - i.i) * 180) * 1000000) AS window_start, make_timestamp(((ts // 180 - i.i) * 180 + 3600) * 1000000) AS window_end, item_id, count(*) AS cnt
FROM views CROSS JOIN range(20) AS i(i) GROUP BY ALL
