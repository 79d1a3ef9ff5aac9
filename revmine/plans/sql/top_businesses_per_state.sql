-- The three most-reviewed businesses per state by valid current reviews.
WITH v AS ({review_valid}),
c AS (SELECT business_id, count(*) AS n FROM v GROUP BY business_id),
j AS (SELECT b.state, c.business_id, c.n FROM c JOIN business b ON c.business_id = b.business_id WHERE b.state IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY n DESC, business_id) AS rk FROM j)
SELECT state, CAST(rk AS INTEGER) AS rank, business_id, n FROM r WHERE rk <= 3
