WITH n AS (SELECT *, CASE WHEN tx_id = '' THEN NULL ELSE tx_id END AS tx FROM order_log),
c AS (SELECT *, CASE WHEN event_type IS NULL OR event_type NOT IN ('create', 'pay') THEN 'bad_event_type'
                     WHEN event_type = 'create' AND tx IS NOT NULL THEN 'create_with_tx'
                     WHEN event_type = 'pay' AND tx IS NULL THEN 'pay_without_tx' END AS reason FROM n)
SELECT seq, order_id, event_type, tx AS tx_id, make_timestamp((ts) * 1000000) AS event_time, reason IS NULL AS valid, reason FROM c
