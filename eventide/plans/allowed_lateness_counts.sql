WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, ingest_ts FROM sensor_readings),
a AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM r),
c AS (SELECT *, ts // 5 * 5 AS ws,
             CASE WHEN max_before IS NULL OR max_before - 3 < ts // 5 * 5 + 5 THEN 'on_time'
                  WHEN max_before - 3 < ts // 5 * 5 + 7 THEN 'late_accepted' ELSE 'too_late' END AS cls
      FROM a),
base AS (SELECT sensor_id, ws, count(*) AS bc, sum(vc)::BIGINT AS bs FROM c WHERE cls = 'on_time' GROUP BY ALL),
late AS (SELECT sensor_id, ws, seq, vc FROM c WHERE cls = 'late_accepted'),
emis AS (
  SELECT b.sensor_id, b.ws, 0 AS emission, b.bc AS cnt, b.bs AS vc_sum FROM base b
  UNION ALL
  SELECT l.sensor_id, l.ws,
         (SELECT count(*) FROM late l2 WHERE l2.sensor_id = l.sensor_id AND l2.ws = l.ws AND l2.seq <= l.seq) - CASE WHEN b.bc IS NULL THEN 1 ELSE 0 END,
         coalesce(b.bc, 0) + (SELECT count(*) FROM late l2 WHERE l2.sensor_id = l.sensor_id AND l2.ws = l.ws AND l2.seq <= l.seq),
         CASE WHEN b.bs IS NULL AND (SELECT sum(l2.vc) FROM late l2 WHERE l2.sensor_id = l.sensor_id AND l2.ws = l.ws AND l2.seq <= l.seq) IS NULL THEN NULL
              ELSE coalesce(b.bs, 0) + coalesce((SELECT sum(l2.vc) FROM late l2 WHERE l2.sensor_id = l.sensor_id AND l2.ws = l.ws AND l2.seq <= l.seq), 0) END
  FROM late l LEFT JOIN base b ON b.sensor_id = l.sensor_id AND b.ws = l.ws)
SELECT sensor_id, make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 5) * 1000000) AS window_end, CAST(emission AS INTEGER) AS emission, cnt::BIGINT AS cnt, vc_sum::BIGINT AS vc_sum FROM emis
