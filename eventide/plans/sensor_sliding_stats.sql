WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings),
w AS (SELECT r.*, ts // 2 * 2 - 2 * i.i AS ws FROM r CROSS JOIN range(3) AS i(i))
SELECT sensor_id, make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 5) * 1000000) AS window_end, count(*) AS cnt, sum(vc)::BIGINT AS vc_sum
FROM w WHERE ws > ts - 5 GROUP BY ALL
