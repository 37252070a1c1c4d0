WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings)
SELECT r.seq, r.sensor_id, CASE WHEN c.value = '1' THEN '1' ELSE 'other' END AS switch
FROM r ASOF LEFT JOIN control_events c ON r.seq > c.seq
