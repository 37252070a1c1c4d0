WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings),
p AS (SELECT * FROM r WHERE vc > 0),
m AS (SELECT *, max(ts + vc) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM p),
n AS (SELECT *, sum(CASE WHEN reach IS NULL OR ts > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM m)
SELECT sensor_id, make_timestamp((min(ts)) * 1000000) AS session_start, make_timestamp((max(ts + vc)) * 1000000) AS session_end, count(*) AS cnt, sum(vc)::BIGINT AS vc_sum
FROM n GROUP BY sensor_id, s
