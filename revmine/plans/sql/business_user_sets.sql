-- Each business's sorted set of distinct training raters (header rows dropped, stars ignored).
WITH r AS (
  SELECT DISTINCT business_id, user_id FROM rating_train
  WHERE NOT (user_id = 'user_id' AND business_id = 'business_id' AND stars = 'stars')
)
SELECT business_id, list_sort(list(user_id)) AS users, CAST(count(*) AS INTEGER) AS n FROM r GROUP BY business_id
