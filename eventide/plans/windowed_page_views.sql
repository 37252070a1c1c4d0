WITH views AS (SELECT DISTINCT seq, ts FROM user_behavior WHERE behavior = 'pv')
SELECT make_timestamp(((ts // 300 - i.i) * 300) * 1000000) AS window_start, make_timestamp(((ts // 300 - i.i) * 300 + 3600) * 1000000) AS window_end, count(*) AS pv
FROM views CROSS JOIN range(12) AS i(i) GROUP BY ALL
