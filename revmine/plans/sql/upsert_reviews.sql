-- The merged table: per review_id, the values of its row with the latest loaded_at.
SELECT review_id, user_id, business_id, stars, useful, text, date, loaded_at FROM ({review_current})
