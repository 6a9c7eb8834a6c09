SELECT class_term,
    row_number() OVER (PARTITION BY class_term ORDER BY count(DISTINCT publication) DESC, descriptor)::INTEGER AS place,
    descriptor, count(DISTINCT publication) AS publication_count
FROM mid_sized JOIN membership USING (class_term) JOIN discussion ON compound = member JOIN indexed USING (publication)
GROUP BY class_term, descriptor
QUALIFY place <= 10
