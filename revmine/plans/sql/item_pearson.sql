-- Pearson weight of each requested business with every other business the requesting user rated,
-- over common raters (0 below two common raters or without variance; written from exact sums).
WITH tr AS ({rating_train_clean}), va AS ({rating_valid_clean}), known AS ({rating_known}),
needed AS (
  SELECT DISTINCT k.business_id AS item_1, t.business_id AS item_2
  FROM known k JOIN tr t ON t.user_id = k.user_id WHERE t.business_id <> k.business_id
),
co AS (
  SELECT nd.item_1, nd.item_2, a.rating AS x, b.rating AS y
  FROM needed nd JOIN tr a ON a.business_id = nd.item_1
  JOIN tr b ON b.business_id = nd.item_2 AND b.user_id = a.user_id
),
s AS (
  SELECT item_1, item_2, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(y * y) AS syy, sum(x * y) AS sxy
  FROM co GROUP BY item_1, item_2
)
SELECT nd.item_1, nd.item_2, coalesce(s.n, 0) AS n,
       CASE WHEN coalesce(s.n, 0) < 2 OR s.n * s.sxx - s.sx * s.sx <= 0 OR s.n * s.syy - s.sy * s.sy <= 0 THEN 0.0
            ELSE (s.n * s.sxy - s.sx * s.sy) / sqrt((s.n * s.sxx - s.sx * s.sx) * (s.n * s.syy - s.sy * s.sy)) END AS weight
FROM needed nd LEFT JOIN s ON nd.item_1 = s.item_1 AND nd.item_2 = s.item_2
