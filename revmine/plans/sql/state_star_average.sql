-- Mean stars per state over valid current reviews joined to their business, ranked.
WITH cur AS ({review_current}),
j AS (
  SELECT b.state, c.stars FROM cur c JOIN business b ON c.business_id = b.business_id
  WHERE c.stars IN (1.0, 2.0, 3.0, 4.0, 5.0) AND b.state IS NOT NULL
)
SELECT state, avg(stars) AS stars, count(*) AS n,
       CAST(row_number() OVER (ORDER BY avg(stars) DESC, state ASC) AS INTEGER) AS rank
FROM j GROUP BY state
