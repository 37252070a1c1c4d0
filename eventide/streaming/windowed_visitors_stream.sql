WITH marked AS (
  SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm FROM user_behavior)
SELECT make_timestamp((ts // 3600 * 3600) * 1000000) AS window_start,
       make_timestamp((ts // 3600 * 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM marked
WHERE behavior = 'pv' AND (wm IS NULL OR wm < ts // 3600 * 3600 + 3600)
GROUP BY ALL
