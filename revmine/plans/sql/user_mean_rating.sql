-- Training users: number of rated businesses and mean rating.
SELECT user_id, count(*) AS n, avg(rating) AS mean FROM ({rating_train_clean}) GROUP BY user_id
