WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings),
n AS (SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1) // 3 + 1 AS group_no FROM r)
SELECT sensor_id, group_no, min(seq) AS first_seq, max(seq) AS last_seq, sum(vc)::BIGINT AS vc_sum
FROM n GROUP BY sensor_id, group_no HAVING count(*) = 3
