-- Mean stars per category (comma split, trimmed, distinct per business), n >= 50, ranked.
WITH v AS ({review_valid}),
cats AS (
  SELECT DISTINCT business_id, trim(c) AS category
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS c FROM business WHERE categories IS NOT NULL)
  WHERE trim(c) <> ''
),
agg AS (
  SELECT category, avg(v.stars) AS stars, count(*) AS n
  FROM v JOIN cats ON v.business_id = cats.business_id GROUP BY category HAVING count(*) >= 50
)
SELECT category, stars, n, CAST(row_number() OVER (ORDER BY stars DESC, category) AS INTEGER) AS rank FROM agg
