SELECT DISTINCT seq, user_id, item_id, category_id, behavior, make_timestamp((ts) * 1000000) AS event_time,
       coalesce(behavior IN ('pv', 'cart', 'fav', 'buy'), false) AS valid,
       CASE WHEN behavior IN ('pv', 'cart', 'fav', 'buy') THEN NULL ELSE 'unknown_behavior' END AS reason
FROM user_behavior
