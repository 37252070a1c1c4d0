SELECT seq AS receipt_seq, tx_id, pay_channel, make_timestamp((ts) * 1000000) AS receipt_time FROM receipt_log
WHERE tx_id NOT IN (SELECT tx_id FROM order_log WHERE event_type = 'pay')
