SELECT class_term, tree_number, count(*) AS solution_count, count(DISTINCT publication) AS publication_count
FROM chemical JOIN discussion ON compound = member JOIN route USING (publication)
GROUP BY ALL
