WITH views AS (SELECT DISTINCT seq, category_id, item_id, ts FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL),
counts AS (
  SELECT (ts // 300 - i.i) * 300 AS ws, category_id, item_id, count(*) AS cnt
  FROM views CROSS JOIN range(12) AS i(i) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ws, category_id ORDER BY cnt DESC, item_id) AS rank FROM counts)
SELECT make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end, category_id, CAST(rank AS INTEGER) AS rank, item_id, cnt
FROM ranked WHERE rank <= 3
