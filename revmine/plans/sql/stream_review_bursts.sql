-- Weeks in which a business got at least three reviews and three times the mean of the eight weeks before.
WITH seen AS (
  SELECT business_id, CAST(date_trunc('week', min(date)) AS DATE) AS week FROM review GROUP BY business_id, review_id
),
weeks AS (SELECT business_id, week, count(*) AS n FROM seen GROUP BY business_id, week),
compared AS (
  SELECT w.business_id, w.week, w.n, coalesce(sum(b.n), 0) / 8 AS usual
  FROM weeks w LEFT JOIN weeks b ON b.business_id = w.business_id AND b.week < w.week AND b.week >= w.week - 56
  GROUP BY ALL
)
SELECT business_id, week, n, usual FROM compared WHERE n >= 3 AND n >= 3 * usual
