-- The user's rated business with the highest non-negative weight to the requested business.
WITH tr AS ({rating_train_clean}), va AS ({rating_valid_clean}), known AS ({rating_known}),
ip AS ({item_pearson}),
c AS (
  SELECT k.user_id, k.business_id, t.business_id AS neighbour, ip.weight, t.rating
  FROM known k JOIN tr t ON t.user_id = k.user_id AND t.business_id <> k.business_id
  JOIN ip ON ip.item_1 = k.business_id AND ip.item_2 = t.business_id
  WHERE round(ip.weight, 9) >= 0
),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY round(weight, 9) DESC, neighbour) AS rk FROM c)
SELECT user_id, business_id, CAST(rk AS INTEGER) AS rank, neighbour, weight, rating FROM r WHERE rk <= 1
