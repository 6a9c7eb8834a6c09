SELECT class_term, descriptor, count(DISTINCT publication) AS publication_count,
    count(DISTINCT compound) AS compound_count
FROM chemical JOIN discussion ON compound = member JOIN indexed USING (publication)
GROUP BY ALL
