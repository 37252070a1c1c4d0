WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings)
SELECT row_number() OVER (ORDER BY seq DESC) - 1 AS position, seq,
       CASE WHEN vc IS NULL THEN json_object('id', sensor_id, 'ts', ts) ELSE json_object('id', sensor_id, 'ts', ts, 'vc', vc) END::VARCHAR AS value
FROM r
