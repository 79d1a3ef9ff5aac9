-- The ten best matches for each name of a top-rated business, scoring every review.
WITH docs AS (
  SELECT review_id, words, len(words) AS l
  FROM (SELECT review_id, regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+') AS words FROM ({load_reviews}))
  WHERE len(words) > 0
),
post AS (SELECT review_id, l, word, count(*) AS f FROM (SELECT review_id, l, unnest(words) AS word FROM docs) GROUP BY ALL),
held AS (SELECT word, count(*) AS d FROM post GROUP BY word),
asked AS (
  SELECT DISTINCT name AS phrase, unnest(regexp_extract_all(lower(name), '[\p{L}\p{Nd}]+')) AS word FROM ({top_rated_businesses})
),
scored AS (
  SELECT phrase, review_id, sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))) AS score
  FROM asked JOIN post USING (word) JOIN held USING (word), (SELECT count(*) AS n, avg(l) AS a FROM docs)
  GROUP BY phrase, review_id
)
SELECT phrase, CAST(rank AS INTEGER) AS rank, review_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY round(score, 6) DESC, review_id) AS rank FROM scored)
WHERE rank <= 10
