WITH views AS (SELECT user_id, ts FROM user_behavior WHERE behavior = 'pv'),
hours AS (SELECT DISTINCT ts // 3600 * 3600 AS ws FROM views),
firsts AS (SELECT user_id, min(ts) AS first_ts FROM views GROUP BY user_id)
SELECT make_timestamp((h.ws) * 1000000) AS window_start, make_timestamp((h.ws + 3600) * 1000000) AS window_end,
       (SELECT count(*) FROM firsts f WHERE f.first_ts < h.ws + 3600) AS uv_cumulative
FROM hours h
