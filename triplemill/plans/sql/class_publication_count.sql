SELECT regexp_extract(class_term, 'CHEBI_(.*)>', 1) AS class_id, count(DISTINCT publication) AS publication_count
FROM chemical JOIN accepted_discussion ON compound = member
GROUP BY class_term
