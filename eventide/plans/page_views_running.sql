WITH views AS (SELECT DISTINCT seq FROM user_behavior WHERE behavior = 'pv')
SELECT seq, count(*) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_so_far FROM views
