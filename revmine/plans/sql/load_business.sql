-- Business directory as read, categories split on ', '.
SELECT business_id, name, city, state, stars, review_count, is_open,
       CASE WHEN categories IS NULL THEN NULL ELSE string_split(categories, ', ') END AS categories_list
FROM business
