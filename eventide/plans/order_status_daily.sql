WITH f AS (
  SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c, min(ts) FILTER (WHERE event_type = 'pay') AS p
  FROM order_log GROUP BY order_id)
SELECT CAST(make_timestamp(coalesce(c, p) * 1000000) AS DATE) AS day,
       count(*) FILTER (WHERE p - c BETWEEN 0 AND 900) AS paid, count(*) FILTER (WHERE p - c > 900) AS paid_late,
       count(*) FILTER (WHERE p IS NULL) AS unpaid, count(*) FILTER (WHERE p < c) AS paid_before_create,
       count(*) FILTER (WHERE c IS NULL) AS pay_without_create
FROM f WHERE c IS NOT NULL OR p IS NOT NULL GROUP BY day
