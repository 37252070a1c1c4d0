WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings),
m AS (SELECT seq, sensor_id, max(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_vc FROM r),
best AS (
  SELECT m.seq, m.sensor_id, m.max_vc, max(p.seq) AS max_seq
  FROM m LEFT JOIN r p ON p.sensor_id = m.sensor_id AND p.vc = m.max_vc AND p.seq <= m.seq
  GROUP BY m.seq, m.sensor_id, m.max_vc)
SELECT b.seq, b.sensor_id, b.max_seq, make_timestamp((p.ts) * 1000000) AS max_ts, b.max_vc
FROM best b LEFT JOIN r p ON p.seq = b.max_seq
