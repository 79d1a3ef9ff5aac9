-- User mean, else business mean, else 3.0.
WITH tr AS ({rating_train_clean}), va AS ({rating_valid_clean}),
um AS (SELECT user_id, avg(rating) AS m FROM tr GROUP BY user_id),
im AS (SELECT business_id, avg(rating) AS m FROM tr GROUP BY business_id)
SELECT va.user_id, va.business_id, coalesce(um.m, im.m, 3.0) AS prediction,
       CASE WHEN um.m IS NOT NULL THEN 'user_mean' WHEN im.m IS NOT NULL THEN 'item_mean' ELSE 'default' END AS branch
FROM va LEFT JOIN um ON va.user_id = um.user_id LEFT JOIN im ON va.business_id = im.business_id
