-- Training businesses: number of raters and mean rating.
SELECT business_id, count(*) AS n, avg(rating) AS mean FROM ({rating_train_clean}) GROUP BY business_id
