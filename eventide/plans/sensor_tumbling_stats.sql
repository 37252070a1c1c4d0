WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings)
SELECT sensor_id, make_timestamp((ts // 5 * 5) * 1000000) AS window_start, make_timestamp((ts // 5 * 5 + 5) * 1000000) AS window_end, count(*) AS cnt, sum(vc)::BIGINT AS vc_sum
FROM r GROUP BY ALL
