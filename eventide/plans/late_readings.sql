WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings),
a AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM r),
c AS (SELECT *, ts // 5 * 5 AS ws,
             CASE WHEN max_before IS NULL OR max_before - 3 < ts // 5 * 5 + 5 THEN 'on_time'
                  WHEN max_before - 3 < ts // 5 * 5 + 7 THEN 'late_accepted' ELSE 'too_late' END AS cls
      FROM a)
SELECT seq, sensor_id, make_timestamp((ts) * 1000000) AS ts, vc, make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 5) * 1000000) AS window_end, make_timestamp((max_before - 3) * 1000000) AS watermark
FROM c WHERE cls = 'too_late'
