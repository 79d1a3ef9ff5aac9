-- Reviewer directory with distinct friend count and number of elite years.
SELECT user_id, name, member_since, review_count, average_stars,
       CAST(len(list_distinct(friends)) AS BIGINT) AS n_friends,
       CAST(len(elite) AS INTEGER) AS n_elite_years
FROM reviewer
