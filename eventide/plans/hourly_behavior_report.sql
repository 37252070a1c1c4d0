WITH events AS (SELECT DISTINCT seq, user_id, behavior, ts FROM user_behavior)
SELECT make_timestamp((ts // 3600 * 3600) * 1000000) AS window_start, make_timestamp((ts // 3600 * 3600 + 3600) * 1000000) AS window_end,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS uv
FROM events GROUP BY ALL
