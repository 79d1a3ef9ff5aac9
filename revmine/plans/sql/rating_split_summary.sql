-- Per export: rows, header rows, unparsable ratings, pairs, repeats and distinct ids.
WITH x AS (
  SELECT 'train' AS split, * FROM rating_train UNION ALL SELECT 'valid' AS split, * FROM rating_valid
), t AS (
  SELECT split, user_id, business_id,
         coalesce(user_id = 'user_id' AND business_id = 'business_id' AND stars = 'stars', false) AS hdr,
         TRY_CAST(trim(stars) AS DOUBLE) IS NULL AS bad
  FROM x
), a AS (
  SELECT split, count(*) AS n_rows, count(*) FILTER (WHERE hdr) AS n_header,
         count(*) FILTER (WHERE NOT hdr AND bad) AS n_bad_stars
  FROM t GROUP BY split
), b AS (
  SELECT split, count(DISTINCT (user_id, business_id)) AS n_pairs, count(*) AS n_kept,
         count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses
  FROM t WHERE NOT hdr AND NOT bad GROUP BY split
)
SELECT a.split, n_rows, n_header, n_bad_stars, n_pairs, n_kept - n_pairs AS n_repeated, n_users, n_businesses
FROM a JOIN b USING (split)
