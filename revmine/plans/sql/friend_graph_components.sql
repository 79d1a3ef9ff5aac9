-- Friendship components over all reviewers (friends that are reviewers, either side listing).
WITH RECURSIVE ids AS (SELECT DISTINCT user_id FROM reviewer),
l AS (
  SELECT DISTINCT r.user_id AS a, f AS b
  FROM (SELECT user_id, unnest(friends) AS f FROM reviewer) r
  WHERE f IN (SELECT user_id FROM ids) AND f <> r.user_id
),
adj AS (SELECT a AS v, b AS w FROM l UNION SELECT b AS v, a AS w FROM l),
reach(v, w) AS (
  SELECT user_id, user_id FROM ids
  UNION
  SELECT r.v, a.w FROM reach r JOIN adj a ON a.v = r.w
),
comp AS (SELECT v, min(w) AS c FROM reach GROUP BY v)
SELECT v AS user_id, c AS community, count(*) OVER (PARTITION BY c) AS size FROM comp
