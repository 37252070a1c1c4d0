WITH marked AS (
  SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm FROM user_behavior),
views AS (SELECT DISTINCT seq, item_id, ts, wm FROM marked WHERE behavior = 'pv'),
counts AS (
  SELECT (ts // 180 - i.i) * 180 AS ws, item_id, count(*) AS cnt
  FROM views CROSS JOIN range(20) AS i(i)
  WHERE wm IS NULL OR (ts // 180 - i.i) * 180 + 3600 > wm
  GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, item_id) AS rank FROM counts)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       CAST(rank AS INTEGER) AS rank, item_id, cnt
FROM ranked WHERE rank <= 3
