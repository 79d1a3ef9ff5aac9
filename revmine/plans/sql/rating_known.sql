-- fragment
-- Requested pairs whose user and business both have training ratings (needs tr, va).
SELECT user_id, business_id FROM va
WHERE user_id IN (SELECT user_id FROM tr) AND business_id IN (SELECT business_id FROM tr)
