WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings),
u AS (SELECT sensor_id, epoch_us(ingest_ts) AS t FROM r)
SELECT sensor_id, make_timestamp(t // 4000000 * 4000000) AS window_start, make_timestamp(t // 4000000 * 4000000 + 4000000) AS window_end, count(*) AS cnt
FROM u GROUP BY ALL
