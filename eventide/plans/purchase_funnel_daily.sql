WITH v AS (SELECT user_id, item_id, min(ts) AS viewed FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT v.*, (SELECT min(ts) FROM user_behavior b WHERE b.user_id = v.user_id AND b.item_id = v.item_id AND behavior = 'cart' AND ts >= viewed) AS cart,
             (SELECT max(ts) FROM user_behavior b WHERE b.user_id = v.user_id AND b.item_id = v.item_id AND behavior = 'buy' AND ts >= viewed) AS buy FROM v)
SELECT CAST(make_timestamp(viewed * 1000000) AS DATE) AS day, count(*) AS viewed, count(cart) AS carted, count(buy) AS bought,
       count(*) FILTER (WHERE buy >= cart) AS bought_from_cart
FROM c GROUP BY day
