-- The current version of every review.
SELECT review_id, user_id, business_id, stars, text, date, loaded_at FROM ({review_current})
