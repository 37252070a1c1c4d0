SELECT sensor_id AS id, ts, vc FROM (SELECT DISTINCT seq, sensor_id, ts, vc FROM sensor_readings)
