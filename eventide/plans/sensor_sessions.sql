WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings),
m AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 3 THEN 1 ELSE 0 END AS starts
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM m)
SELECT sensor_id, make_timestamp((min(ts)) * 1000000) AS session_start, make_timestamp((max(ts) + 3) * 1000000) AS session_end, count(*) AS cnt, sum(vc)::BIGINT AS vc_sum
FROM n GROUP BY sensor_id, s
