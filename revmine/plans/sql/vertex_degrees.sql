-- Number of neighbours of each vertex of the co-occurrence graph.
SELECT v AS vertex, count(*) AS degree FROM ({graph_adjacency}) GROUP BY v
