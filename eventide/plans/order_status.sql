WITH f AS (
  SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c, min(ts) FILTER (WHERE event_type = 'pay') AS p
  FROM order_log GROUP BY order_id)
SELECT order_id,
       CASE WHEN p IS NULL THEN 'unpaid' WHEN c IS NULL THEN 'pay_without_create' WHEN p - c < 0 THEN 'paid_before_create'
            WHEN p - c <= 900 THEN 'paid' ELSE 'paid_late' END AS status,
       make_timestamp((c) * 1000000) AS create_time, make_timestamp((p) * 1000000) AS pay_time, p - c AS delay_s
FROM f WHERE c IS NOT NULL OR p IS NOT NULL
