-- Item-based prediction from the best non-negative neighbour, with mean fallbacks.
WITH tr AS ({rating_train_clean}), va AS ({rating_valid_clean}),
sn AS ({select_neighbours}),
um AS (SELECT user_id, avg(rating) AS m FROM tr GROUP BY user_id),
im AS (SELECT business_id, avg(rating) AS m FROM tr GROUP BY business_id),
agg AS (SELECT user_id, business_id, sum(weight * rating) AS num, sum(abs(weight)) AS den FROM sn GROUP BY user_id, business_id)
SELECT va.user_id, va.business_id,
       CASE WHEN agg.den > 0 THEN agg.num / agg.den
            WHEN um.m IS NOT NULL THEN um.m WHEN im.m IS NOT NULL THEN im.m ELSE 3.0 END AS prediction,
       CASE WHEN agg.den > 0 THEN 'cf' WHEN um.m IS NOT NULL THEN 'user_mean'
            WHEN im.m IS NOT NULL THEN 'item_mean' ELSE 'default' END AS branch
FROM va LEFT JOIN um ON va.user_id = um.user_id LEFT JOIN im ON va.business_id = im.business_id
LEFT JOIN agg ON va.user_id = agg.user_id AND va.business_id = agg.business_id
