-- Whether each requested pair's user and business have training ratings.
WITH tr AS ({rating_train_clean}), va AS ({rating_valid_clean})
SELECT user_id, business_id,
       user_id IN (SELECT user_id FROM tr) AS user_known,
       business_id IN (SELECT business_id FROM tr) AS business_known
FROM va
