-- Each valid review with the count and mean stars of strictly earlier reviews of its business and its author.
SELECT review_id, user_id, business_id, stars, date,
       count(*) OVER b AS business_n, avg(stars) OVER b AS business_mean,
       count(*) OVER u AS user_n, avg(stars) OVER u AS user_mean
FROM ({load_reviews})
WINDOW b AS (PARTITION BY business_id ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       u AS (PARTITION BY user_id ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
