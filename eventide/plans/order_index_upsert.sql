WITH latest AS (SELECT order_id, arg_max({'event_type': event_type, 'tx_id': tx_id, 'ts': ts}, seq) AS r FROM order_log GROUP BY order_id)
SELECT CAST(order_id AS VARCHAR) AS doc_id,
       CASE WHEN r.tx_id IS NULL THEN json_object('order_id', order_id, 'event_type', r.event_type, 'ts', r.ts)
            ELSE json_object('order_id', order_id, 'event_type', r.event_type, 'tx_id', r.tx_id, 'ts', r.ts) END::VARCHAR AS document
FROM latest
