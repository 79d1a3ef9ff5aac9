-- Absolute errors per predictor in buckets [0,1), [1,2), [2,3), [3,4) and >= 4.
WITH va AS ({rating_valid_clean}),
p AS (
  SELECT 'user_cf' AS method, * FROM ({user_cf_predictions})
  UNION ALL SELECT 'item_cf', * FROM ({item_cf_predictions})
  UNION ALL SELECT 'cold_start', * FROM ({cold_start_predictions})
),
e AS (
  SELECT method, CAST(least(floor(abs(p.prediction - va.rating)), 4) AS INTEGER) AS bucket
  FROM p JOIN va ON p.user_id = va.user_id AND p.business_id = va.business_id
),
grid AS (SELECT m.method, CAST(b.bucket AS INTEGER) AS bucket
         FROM (VALUES ('user_cf'), ('item_cf'), ('cold_start')) m(method),
              (VALUES (0), (1), (2), (3), (4)) b(bucket))
SELECT grid.method, grid.bucket, count(e.bucket) AS n
FROM grid LEFT JOIN e ON grid.method = e.method AND grid.bucket = e.bucket
GROUP BY grid.method, grid.bucket
