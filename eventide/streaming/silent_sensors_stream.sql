WITH readings AS (SELECT DISTINCT sensor_id, seq, ts FROM sensor_readings),
     followed AS (SELECT *, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS back FROM readings)
SELECT sensor_id, seq AS last_seq, make_timestamp(ts * 1000000) AS last_time, make_timestamp((ts + 5) * 1000000) AS alarm_time,
       make_timestamp(back * 1000000) AS back_time
FROM followed WHERE back IS NULL OR back > ts + 5
