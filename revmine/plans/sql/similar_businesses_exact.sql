-- Business pairs whose training-rater sets have Jaccard >= 0.5 (all pairs sharing a rater).
WITH r AS (
  SELECT DISTINCT business_id, user_id FROM rating_train
  WHERE NOT (user_id = 'user_id' AND business_id = 'business_id' AND stars = 'stars')
),
n AS (SELECT business_id, count(*) AS n FROM r GROUP BY business_id),
common AS (
  SELECT a.business_id AS b1, b.business_id AS b2, count(*) AS c
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.business_id < b.business_id GROUP BY 1, 2
)
SELECT b1 AS business_id_1, b2 AS business_id_2, c / (n1.n + n2.n - c) AS similarity
FROM common JOIN n n1 ON n1.business_id = b1 JOIN n n2 ON n2.business_id = b2
WHERE c / (n1.n + n2.n - c) >= 0.5
