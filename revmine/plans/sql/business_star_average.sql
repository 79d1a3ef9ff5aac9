-- Per business: count and mean of valid current review stars, with the directory rating.
WITH v AS ({review_valid})
SELECT b.business_id, count(*) AS n, avg(v.stars) AS mean_stars, any_value(b.stars) AS directory_stars
FROM v JOIN business b ON v.business_id = b.business_id
GROUP BY b.business_id
