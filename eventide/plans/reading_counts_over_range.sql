WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings)
SELECT seq, sensor_id, make_timestamp((ts) * 1000000) AS ts, count(*) OVER (PARTITION BY sensor_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt FROM r
