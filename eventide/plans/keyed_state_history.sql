WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings),
nn AS (SELECT seq, sensor_id, vc FROM r WHERE vc IS NOT NULL)
SELECT r.seq, r.sensor_id,
       lag(r.vc) OVER (PARTITION BY r.sensor_id ORDER BY r.seq) AS prev_vc,
       coalesce((SELECT list(x.vc ORDER BY x.seq) FROM (
           SELECT nn.vc, nn.seq FROM nn WHERE nn.sensor_id = r.sensor_id AND nn.seq <= r.seq ORDER BY nn.seq DESC LIMIT 5) x), []) AS recent,
       CASE WHEN r.vc IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY r.sensor_id, r.vc ORDER BY r.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS same_level_count
FROM r
