-- Modularity of the component partition from its definition over ordered vertex pairs.
WITH RECURSIVE adj AS ({graph_adjacency}),
reach(v, w) AS (
  SELECT v, v FROM (SELECT DISTINCT v FROM adj)
  UNION
  SELECT r.v, a.w FROM reach r JOIN adj a ON a.v = r.w
),
comp AS (SELECT v, min(w) AS c FROM reach GROUP BY v),
deg AS (SELECT v, count(*) AS k FROM adj GROUP BY v),
m AS (SELECT count(*) / 2.0 AS m FROM adj),
pairs AS (
  SELECT a.v AS i, b.v AS j, di.k AS ki, dj.k AS kj,
         CASE WHEN EXISTS (SELECT 1 FROM adj WHERE adj.v = a.v AND adj.w = b.v) THEN 1.0 ELSE 0.0 END AS aij
  FROM comp a JOIN comp b ON a.c = b.c JOIN deg di ON di.v = a.v JOIN deg dj ON dj.v = b.v
)
SELECT sum(CASE WHEN i <> j THEN aij - ki * kj / (2 * m) ELSE 0 END) / (2 * m) AS q_residual,
       sum(aij - ki * kj / (2 * m)) / (2 * m) AS q_standard
FROM pairs, m GROUP BY m.m
