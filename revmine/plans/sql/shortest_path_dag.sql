-- Breadth-first distance and sorted shortest-path parents for every reachable (root, vertex).
WITH RECURSIVE adj AS ({graph_adjacency}),
n AS (SELECT count(DISTINCT v) AS n FROM adj),
walk(root, v, d) AS (
  SELECT v, v, 0 FROM (SELECT DISTINCT v FROM adj)
  UNION
  SELECT w.root, a.w, w.d + 1 FROM walk w JOIN adj a ON a.v = w.v WHERE w.d < (SELECT n FROM n)
),
dist AS (SELECT root, v, min(d) AS d FROM walk GROUP BY root, v)
SELECT x.root, x.v AS vertex, CAST(x.d AS INTEGER) AS dist,
       coalesce((SELECT list_sort(list(a.w)) FROM adj a JOIN dist y ON y.root = x.root AND y.v = a.w
                 WHERE a.v = x.v AND y.d = x.d - 1), []) AS parents
FROM dist x
