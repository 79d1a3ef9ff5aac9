-- Quarantine: current versions failing a rule, with the first failed rule.
WITH cur AS ({review_current}),
r AS (
  SELECT *, CASE WHEN user_id IS NULL THEN 'null_user'
                 WHEN stars IS NULL OR stars NOT IN (1.0, 2.0, 3.0, 4.0, 5.0) THEN 'bad_stars'
                 WHEN business_id NOT IN (SELECT business_id FROM business) THEN 'unknown_business'
            END AS reason
  FROM cur
)
SELECT review_id, reason, user_id, business_id, stars, loaded_at FROM r WHERE reason IS NOT NULL
