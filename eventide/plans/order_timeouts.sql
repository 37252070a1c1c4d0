WITH o AS (
  SELECT *, first_value(CASE WHEN event_type = 'pay' THEN {'ts': ts, 'seq': seq} END IGNORE NULLS)
            OVER (PARTITION BY order_id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt
  FROM order_log)
SELECT seq AS create_seq, order_id,
       CASE WHEN nxt.ts - ts < 900 THEN 'matched' ELSE 'timeout' END AS status,
       make_timestamp((ts) * 1000000) AS create_time, make_timestamp((ts + 900) * 1000000) AS deadline,
       CASE WHEN nxt.ts - ts < 900 THEN nxt.seq END AS pay_seq,
       CASE WHEN nxt.ts - ts < 900 THEN make_timestamp((nxt.ts) * 1000000) END AS pay_time
FROM o WHERE event_type = 'create'
