WITH clicks AS (SELECT DISTINCT seq, province, ad_id, ts FROM ad_click_log),

counts AS (
  SELECT (ts // 300 - i.i) * 300 AS ws, province, ad_id, count(*) AS cnt
  FROM clicks CROSS JOIN range(12) AS i(i) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, province, ad_id) AS rank FROM counts)
SELECT make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, province, ad_id, cnt
FROM ranked WHERE rank <= 3
