WITH b AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, item_id FROM user_behavior WHERE behavior = 'buy'),
n AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id)
SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS baskets, any_value(p.n) AS baskets_a, any_value(q.n) AS baskets_b
FROM b x JOIN b y ON x.user_id = y.user_id AND x.day = y.day AND x.item_id < y.item_id
JOIN n p ON p.item_id = x.item_id JOIN n q ON q.item_id = y.item_id GROUP BY x.item_id, y.item_id
