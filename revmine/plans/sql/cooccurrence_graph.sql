-- Reviewer pairs sharing at least seven reviewed businesses (any version or stars).
WITH b AS (SELECT DISTINCT user_id, business_id FROM review WHERE user_id IS NOT NULL)
SELECT x.user_id AS src, y.user_id AS dst, count(*) AS n_common
FROM b x JOIN b y ON x.business_id = y.business_id AND x.user_id < y.user_id
GROUP BY x.user_id, y.user_id HAVING count(*) >= 7
