SELECT s, p, o, count(*) AS row_count, count(DISTINCT g) AS graph_count, bool_or(g IS NULL) AS in_default_graph
FROM triples GROUP BY ALL
