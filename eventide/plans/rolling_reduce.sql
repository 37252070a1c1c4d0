WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings)
SELECT seq, sensor_id, make_timestamp((ts) * 1000000) AS ts, sum(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS vc_sum FROM r
