WITH clicks AS (SELECT DISTINCT seq, user_id, ad_id, ts FROM ad_click_log),
numbered AS (
  SELECT seq, user_id, ad_id, ts, DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER) AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, ts // 86400 ORDER BY seq) AS position
  FROM clicks),
decided AS (
  SELECT *, CASE WHEN position <= 100 THEN 'pass' WHEN position = 101 THEN 'warn' ELSE 'drop' END AS status FROM numbered),
passed AS (SELECT * FROM decided WHERE status = 'pass'),
counts AS (
  SELECT (ts // 300 - i.i) * 300 AS ws, user_id, ad_id, count(*) AS cnt
  FROM passed CROSS JOIN range(12) AS i(i) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, user_id, ad_id) AS rank FROM counts)
SELECT make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, user_id, ad_id, cnt
FROM ranked WHERE rank <= 3
