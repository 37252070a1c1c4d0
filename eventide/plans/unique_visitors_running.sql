WITH views AS (SELECT DISTINCT seq, user_id FROM user_behavior WHERE behavior = 'pv'),
firsts AS (SELECT user_id, min(seq) AS first_seq FROM views GROUP BY user_id)
SELECT v.seq, v.user_id,
       sum(CASE WHEN v.seq = f.first_seq THEN 1 ELSE 0 END) OVER (ORDER BY v.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS uv_so_far
FROM views v JOIN firsts f USING (user_id)
