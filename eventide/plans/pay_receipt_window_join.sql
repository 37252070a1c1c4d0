WITH pays AS (SELECT seq AS pay_seq, order_id, tx_id, ts AS pay_ts FROM order_log WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''),
receipts AS (SELECT seq AS receipt_seq, tx_id, pay_channel, ts AS receipt_ts FROM receipt_log)
SELECT p.tx_id, make_timestamp((p.pay_ts // 3 * 3) * 1000000) AS window_start, make_timestamp((p.pay_ts // 3 * 3 + 3) * 1000000) AS window_end, p.pay_seq, r.receipt_seq,
       make_timestamp((p.pay_ts) * 1000000) AS pay_time, make_timestamp((r.receipt_ts) * 1000000) AS receipt_time
FROM pays p JOIN receipts r ON p.tx_id = r.tx_id AND p.pay_ts // 3 = r.receipt_ts // 3
