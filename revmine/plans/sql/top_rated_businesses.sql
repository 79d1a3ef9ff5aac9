-- The twenty best mean-star businesses among those with at least twenty valid current reviews.
WITH v AS ({review_valid}),
c AS (SELECT business_id, count(*) AS n, avg(stars) AS mean_stars FROM v GROUP BY business_id HAVING count(*) >= 20),
j AS (SELECT c.business_id, b.name, b.state, c.n, c.mean_stars FROM c JOIN business b ON c.business_id = b.business_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY mean_stars DESC, n DESC, business_id) AS INTEGER) AS rank,
         business_id, name, state, n, mean_stars FROM j
) WHERE rank <= 20
