-- Requested pairs with an untrained user or business, and which side is missing.
SELECT user_id, business_id,
       CASE WHEN NOT user_known AND NOT business_known THEN 'both'
            WHEN NOT user_known THEN 'user' ELSE 'business' END AS reason
FROM ({classify_cold_start}) WHERE NOT (user_known AND business_known)
