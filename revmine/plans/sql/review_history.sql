-- Every distinct row version of a review, numbered, with the span in which it was current.
SELECT review_id, CAST(row_number() OVER w AS INTEGER) AS version, user_id, business_id, stars, useful, funny, cool, text, date,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM review)
WINDOW w AS (PARTITION BY review_id ORDER BY loaded_at)
