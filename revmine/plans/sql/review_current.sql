-- fragment
-- Current version of each review: its row with the latest loaded_at (copies are identical).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn FROM review
) WHERE rn = 1
