SELECT sensor_id, make_timestamp((ts + 5) * 1000000) AS fire_time, count(DISTINCT seq) AS readings FROM sensor_readings GROUP BY ALL
