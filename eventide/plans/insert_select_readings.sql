WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings),
busiest AS (SELECT sensor_id FROM r GROUP BY sensor_id ORDER BY count(*) DESC, sensor_id LIMIT 1)
SELECT r.sensor_id AS id, r.ts, r.vc FROM r JOIN busiest USING (sensor_id)
