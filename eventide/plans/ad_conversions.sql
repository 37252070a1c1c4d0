WITH c AS (SELECT DISTINCT seq, user_id, ad_id, ts FROM ad_click_log),
p AS (SELECT DISTINCT seq, user_id, ts FROM user_behavior WHERE behavior = 'buy'),
credited AS (SELECT p.seq, p.user_id, c.ad_id FROM p JOIN c ON c.user_id = p.user_id AND c.ts BETWEEN p.ts - 86400 AND p.ts
             QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY c.ts DESC, c.seq DESC) = 1),
s AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM credited GROUP BY ad_id)
SELECT ad_id, count(*) AS clicks, coalesce(any_value(purchases), 0) AS purchases, coalesce(any_value(buyers), 0) AS buyers
FROM c LEFT JOIN s USING (ad_id) GROUP BY ad_id
