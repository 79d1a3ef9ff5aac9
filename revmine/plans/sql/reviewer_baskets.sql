-- Each reviewer's sorted set of reviewed businesses over every row with a reviewer.
WITH b AS (SELECT DISTINCT user_id, business_id FROM review WHERE user_id IS NOT NULL)
SELECT user_id, list_sort(list(business_id)) AS businesses, CAST(count(*) AS INTEGER) AS n FROM b GROUP BY user_id
