WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings),
a AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM r)
SELECT seq, sensor_id, make_timestamp((ts) * 1000000) AS ts, make_timestamp((max_before - 3) * 1000000) AS watermark,
       CASE WHEN max_before IS NULL THEN 0 ELSE greatest(max_before - ts, 0) END::BIGINT AS behind_s,
       coalesce(ts < max_before - 3, false) AS late
FROM a
