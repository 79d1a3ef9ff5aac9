-- Reviewers by the month of their first review, and how many of them write in each later month.
WITH valid AS (SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month FROM ({load_reviews})),
first AS (SELECT user_id, min(month) AS cohort FROM valid GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, cohort_size,
       count(DISTINCT user_id) AS active, count(DISTINCT user_id) / cohort_size AS share
FROM valid JOIN first USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, months_after, cohort_size
