WITH events AS (SELECT DISTINCT seq, user_id, item_id, behavior, ts FROM user_behavior),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800 THEN 1 ELSE 0 END AS starts
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM marked)
SELECT user_id, make_timestamp((min(ts)) * 1000000) AS session_start, make_timestamp((max(ts) + 1800) * 1000000) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS page_views, count(DISTINCT item_id) AS distinct_items
FROM numbered GROUP BY user_id, s
