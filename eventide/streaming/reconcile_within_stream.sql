WITH orders AS (
  SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM order_log),
receipts_marked AS (
  SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM receipt_log),
pays AS (SELECT seq AS pay_seq, order_id, tx_id, ts AS pay_ts FROM orders
         WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '' AND (wm IS NULL OR ts >= wm)),
receipts AS (SELECT seq AS receipt_seq, tx_id, pay_channel, ts AS receipt_ts FROM receipts_marked
             WHERE wm IS NULL OR ts >= wm)
SELECT p.tx_id, p.order_id, p.pay_seq, r.receipt_seq, make_timestamp(p.pay_ts * 1000000) AS pay_time,
       make_timestamp(r.receipt_ts * 1000000) AS receipt_time, r.pay_channel
FROM pays p JOIN receipts r ON p.tx_id = r.tx_id AND r.receipt_ts BETWEEN p.pay_ts - 3600 AND p.pay_ts + 3600
