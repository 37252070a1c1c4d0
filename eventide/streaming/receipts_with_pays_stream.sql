WITH pays AS (SELECT seq AS pay_seq, order_id, tx_id, ts AS pay_ts FROM order_log WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '')
SELECT r.seq AS receipt_seq, r.tx_id, r.pay_channel, make_timestamp(r.ts * 1000000) AS receipt_time, p.order_id, p.pay_seq, make_timestamp(p.pay_ts * 1000000) AS pay_time
FROM receipt_log r LEFT JOIN pays p ON p.tx_id = r.tx_id AND abs(p.pay_ts - r.ts) <= 3600
