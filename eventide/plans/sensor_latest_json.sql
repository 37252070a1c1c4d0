WITH latest AS (SELECT sensor_id, arg_max({'ts': ts, 'vc': vc}, seq) AS r FROM sensor_readings GROUP BY sensor_id)
SELECT sensor_id AS field,
       CASE WHEN r.vc IS NULL THEN json_object('id', sensor_id, 'ts', r.ts) ELSE json_object('id', sensor_id, 'ts', r.ts, 'vc', r.vc) END::VARCHAR AS value
FROM latest
