-- fragment
-- Cleaned training ratings: header rows and unparsable ratings dropped, highest rating per pair.
SELECT user_id, business_id, max(TRY_CAST(trim(stars) AS DOUBLE)) AS rating
FROM rating_train
WHERE NOT (user_id = 'user_id' AND business_id = 'business_id' AND stars = 'stars')
  AND TRY_CAST(trim(stars) AS DOUBLE) IS NOT NULL
GROUP BY user_id, business_id
