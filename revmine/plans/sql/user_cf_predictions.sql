-- User-based prediction: mean(u) + sum w (r(v,i) - m_v) / sum |w|, with mean fallbacks.
WITH tr AS ({rating_train_clean}), va AS ({rating_valid_clean}), known AS ({rating_known}),
up AS ({user_pearson}),
um AS (SELECT user_id, avg(rating) AS m FROM tr GROUP BY user_id),
im AS (SELECT business_id, avg(rating) AS m FROM tr GROUP BY business_id),
terms AS (
  SELECT k.user_id, k.business_id, up.weight AS w, t.rating - up.mean_2 AS dev
  FROM known k JOIN tr t ON t.business_id = k.business_id AND t.user_id <> k.user_id
  JOIN up ON up.user_1 = k.user_id AND up.user_2 = t.user_id
),
agg AS (SELECT user_id, business_id, sum(w * dev) AS num, sum(abs(w)) AS den FROM terms GROUP BY user_id, business_id)
SELECT va.user_id, va.business_id,
       CASE WHEN agg.den > 0 THEN um.m + coalesce(agg.num, 0) / agg.den
            WHEN um.m IS NOT NULL THEN um.m WHEN im.m IS NOT NULL THEN im.m ELSE 3.0 END AS prediction,
       CASE WHEN agg.den > 0 THEN 'cf' WHEN um.m IS NOT NULL THEN 'user_mean'
            WHEN im.m IS NOT NULL THEN 'item_mean' ELSE 'default' END AS branch
FROM va LEFT JOIN um ON va.user_id = um.user_id LEFT JOIN im ON va.business_id = im.business_id
LEFT JOIN agg ON va.user_id = agg.user_id AND va.business_id = agg.business_id
