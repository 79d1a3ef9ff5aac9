-- fragment
-- Valid current reviews: whole 1-5 stars.
SELECT * FROM ({review_current}) WHERE stars IN (1.0, 2.0, 3.0, 4.0, 5.0)
