WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings)
SELECT sensor_id || '|' || ts || '|' || coalesce(CAST(vc AS VARCHAR), '') AS line FROM r
