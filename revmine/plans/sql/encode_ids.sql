-- Dense codes per kind: training ids in id order, then validation-only ids.
WITH tr AS ({rating_train_clean}), va AS ({rating_valid_clean}),
ids AS (
  SELECT 'user' AS kind, user_id AS id, true AS in_train FROM (SELECT DISTINCT user_id FROM tr)
  UNION ALL
  SELECT 'user', user_id, false FROM (SELECT DISTINCT user_id FROM va WHERE user_id NOT IN (SELECT user_id FROM tr))
  UNION ALL
  SELECT 'business', business_id, true FROM (SELECT DISTINCT business_id FROM tr)
  UNION ALL
  SELECT 'business', business_id, false FROM (SELECT DISTINCT business_id FROM va WHERE business_id NOT IN (SELECT business_id FROM tr))
)
SELECT kind, id, CAST(row_number() OVER (PARTITION BY kind ORDER BY in_train DESC, id) - 1 AS INTEGER) AS idx, in_train
FROM ids
