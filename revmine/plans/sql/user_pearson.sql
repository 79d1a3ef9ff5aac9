-- Pearson weight of each requesting user with every other rater of the requested business,
-- over co-rated businesses and centred on the co-rated means (written from exact sums).
WITH tr AS ({rating_train_clean}), va AS ({rating_valid_clean}), known AS ({rating_known}),
needed AS (
  SELECT DISTINCT k.user_id AS user_1, t.user_id AS user_2
  FROM known k JOIN tr t ON t.business_id = k.business_id WHERE t.user_id <> k.user_id
),
co AS (
  SELECT nd.user_1, nd.user_2, a.rating AS x, b.rating AS y
  FROM needed nd JOIN tr a ON a.user_id = nd.user_1
  JOIN tr b ON b.user_id = nd.user_2 AND b.business_id = a.business_id
),
s AS (
  SELECT user_1, user_2, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(y * y) AS syy, sum(x * y) AS sxy
  FROM co GROUP BY user_1, user_2
)
SELECT nd.user_1, nd.user_2, coalesce(s.n, 0) AS n, s.sx / s.n AS mean_1, s.sy / s.n AS mean_2,
       CASE WHEN coalesce(s.n, 0) = 0 OR s.n * s.sxx - s.sx * s.sx <= 0 OR s.n * s.syy - s.sy * s.sy <= 0 THEN 0.0
            ELSE (s.n * s.sxy - s.sx * s.sy) / sqrt((s.n * s.sxx - s.sx * s.sx) * (s.n * s.syy - s.sy * s.sy)) END AS weight
FROM needed nd LEFT JOIN s ON nd.user_1 = s.user_1 AND nd.user_2 = s.user_2
