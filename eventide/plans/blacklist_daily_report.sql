WITH clicks AS (SELECT DISTINCT seq, user_id, ad_id, ts FROM ad_click_log),
numbered AS (
  SELECT seq, user_id, ad_id, ts, DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER) AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, ts // 86400 ORDER BY seq) AS position
  FROM clicks),
decided AS (
  SELECT *, CASE WHEN position <= 100 THEN 'pass' WHEN position = 101 THEN 'warn' ELSE 'drop' END AS status FROM numbered)
SELECT day, count(*) FILTER (WHERE status = 'pass') AS passed, count(*) FILTER (WHERE status <> 'pass') AS withheld,
       count(*) FILTER (WHERE status = 'warn') AS blacklisted_pairs
FROM decided GROUP BY day
