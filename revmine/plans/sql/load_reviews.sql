-- Clean review table: current versions with a user, a whole 1-5 rating and a known business.
WITH cur AS ({review_current})
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, loaded_at
FROM cur
WHERE user_id IS NOT NULL AND stars IN (1.0, 2.0, 3.0, 4.0, 5.0)
  AND business_id IN (SELECT business_id FROM business)
