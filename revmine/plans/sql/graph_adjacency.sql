-- fragment
-- Both directions of every co-occurrence edge.
SELECT src AS v, dst AS w FROM ({cooccurrence_graph}) UNION ALL SELECT dst AS v, src AS w FROM ({cooccurrence_graph})
