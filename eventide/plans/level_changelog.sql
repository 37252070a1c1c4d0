WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings),
n AS (SELECT seq, sensor_id, count(*) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM r)
SELECT seq, sensor_id, true AS is_add, n AS cnt FROM n
UNION ALL
SELECT seq, sensor_id, false AS is_add, n - 1 AS cnt FROM n WHERE n > 1
