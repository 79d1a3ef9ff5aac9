-- RMSE of the three deterministic predictors on the held-out ratings.
WITH va AS ({rating_valid_clean}),
p AS (
  SELECT 'user_cf' AS method, * FROM ({user_cf_predictions})
  UNION ALL SELECT 'item_cf', * FROM ({item_cf_predictions})
  UNION ALL SELECT 'cold_start', * FROM ({cold_start_predictions})
)
SELECT method, sqrt(avg((p.prediction - va.rating) * (p.prediction - va.rating))) AS rmse, count(*) AS n
FROM p JOIN va ON p.user_id = va.user_id AND p.business_id = va.business_id GROUP BY method
