-- Category sets on at least 1 % of multi-category businesses, by enumerating every subset
-- of every basket (baskets of categories are short).
WITH RECURSIVE b AS (
  SELECT DISTINCT business_id, trim(c) AS item
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS c FROM business WHERE categories IS NOT NULL)
  WHERE trim(c) <> ''
),
kept AS (SELECT business_id FROM b GROUP BY business_id HAVING count(*) > 1),
kb AS (SELECT * FROM b WHERE business_id IN (SELECT business_id FROM kept)),
s AS (SELECT CAST(ceil(count(*) / 100.0) AS BIGINT) AS support FROM kept),
occ(business_id, items) AS (
  SELECT business_id, [item] FROM kb
  UNION ALL
  SELECT o.business_id, list_append(o.items, kb.item)
  FROM occ o JOIN kb ON kb.business_id = o.business_id AND kb.item > o.items[-1]
)
SELECT items, CAST(len(items) AS INTEGER) AS size, count(*) AS support
FROM occ GROUP BY items HAVING count(*) >= (SELECT support FROM s)
