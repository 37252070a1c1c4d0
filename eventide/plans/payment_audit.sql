WITH pays AS (SELECT seq AS pay_seq, order_id, tx_id, ts AS pay_ts FROM order_log WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''),
receipts AS (SELECT seq AS receipt_seq, tx_id, pay_channel, ts AS receipt_ts FROM receipt_log)
SELECT p.pay_seq, p.order_id, p.tx_id, make_timestamp((p.pay_ts) * 1000000) AS pay_time,
       CASE WHEN count(r.receipt_seq) = 0 THEN 'no_receipt'
            WHEN bool_or(abs(r.receipt_ts - p.pay_ts) <= 3600) THEN 'receipted' ELSE 'receipt_out_of_window' END AS status,
       count(r.receipt_seq) AS receipts
FROM pays p LEFT JOIN receipts r ON p.tx_id = r.tx_id
GROUP BY p.pay_seq, p.order_id, p.tx_id, p.pay_ts
