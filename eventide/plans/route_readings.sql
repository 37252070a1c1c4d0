WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings)
SELECT seq, sensor_id, make_timestamp((ts) * 1000000) AS ts, vc,
       CASE WHEN vc IS NULL THEN 'missing' WHEN vc % 2 = 0 THEN 'even' ELSE 'odd' END AS route FROM r
