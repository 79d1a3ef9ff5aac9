-- Valid reviews of known businesses by month, with each business's mean up to the month's end.
WITH valid AS (
  SELECT business_id, CAST(date_trunc('month', date) AS DATE) AS month, stars FROM ({load_reviews})
)
SELECT m.business_id, m.month, count(*) FILTER (v.month = m.month) AS n, avg(v.stars) FILTER (v.month = m.month) AS mean_stars,
       count(*) AS n_to_date, avg(v.stars) AS mean_to_date
FROM (SELECT DISTINCT business_id, month FROM valid) m JOIN valid v ON v.business_id = m.business_id AND v.month <= m.month
GROUP BY m.business_id, m.month
