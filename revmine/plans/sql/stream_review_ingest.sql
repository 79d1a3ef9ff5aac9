-- Every distinct row version of the feed once.
SELECT DISTINCT review_id, user_id, business_id, stars, useful, funny, cool, text, date, loaded_at FROM review
