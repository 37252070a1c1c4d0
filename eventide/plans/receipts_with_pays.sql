WITH pays AS (SELECT seq AS pay_seq, order_id, tx_id, ts AS pay_ts FROM order_log WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''),
receipts AS (SELECT seq AS receipt_seq, tx_id, pay_channel, ts AS receipt_ts FROM receipt_log)
SELECT r.receipt_seq, r.tx_id, r.pay_channel, make_timestamp((r.receipt_ts) * 1000000) AS receipt_time, p.order_id, p.pay_seq, make_timestamp((p.pay_ts) * 1000000) AS pay_time
FROM pays p RIGHT JOIN receipts r ON p.tx_id = r.tx_id
