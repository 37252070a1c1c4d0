WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings),
u AS (SELECT sensor_id, epoch_us(ingest_ts) AS t FROM r),
w AS (SELECT sensor_id, t, t // 3000000 * 3000000 - 3000000 * i.i AS ws FROM u CROSS JOIN range(2) AS i(i))
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, count(*) AS cnt
FROM w WHERE ws > t - 5000000 GROUP BY ALL
