-- Each vertex with the smallest vertex reachable from it.
WITH RECURSIVE adj AS ({graph_adjacency}),
reach(v, w) AS (
  SELECT v, v FROM (SELECT DISTINCT v FROM adj)
  UNION
  SELECT r.v, a.w FROM reach r JOIN adj a ON a.v = r.w
)
SELECT v AS vertex, min(w) AS community FROM reach GROUP BY v
