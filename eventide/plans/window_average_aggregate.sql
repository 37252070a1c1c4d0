WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc FROM sensor_readings)
SELECT sensor_id, make_timestamp((ts // 5 * 5) * 1000000) AS window_start, make_timestamp((ts // 5 * 5 + 5) * 1000000) AS window_end,
       count(vc) AS n, CASE WHEN count(vc) > 0 THEN sum(vc) / count(vc) END AS vc_avg
FROM r GROUP BY ALL
