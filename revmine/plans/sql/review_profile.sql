-- One-row profile of current reviews.
WITH cur AS ({review_current}),
u AS (SELECT user_id, count(*) AS n FROM cur WHERE user_id IS NOT NULL GROUP BY user_id),
b AS (SELECT business_id, count(*) AS n FROM cur GROUP BY business_id)
SELECT
  (SELECT count(*) FROM cur WHERE useful > 0) AS n_review_useful,
  (SELECT count(*) FROM cur WHERE stars = 5.0) AS n_review_5_star,
  (SELECT CAST(max(length(text)) AS INTEGER) FROM cur) AS n_characters,
  (SELECT count(*) FROM u) AS n_user,
  (SELECT list({'user_id': user_id, 'n': n} ORDER BY n DESC, user_id) FROM (SELECT * FROM u ORDER BY n DESC, user_id LIMIT 20)) AS top20_user,
  (SELECT count(*) FROM b) AS n_business,
  (SELECT list({'business_id': business_id, 'n': n} ORDER BY n DESC, business_id) FROM (SELECT * FROM b ORDER BY n DESC, business_id LIMIT 20)) AS top20_business
