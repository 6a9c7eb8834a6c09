SELECT class_term, count(DISTINCT publication) AS publication_count, count(DISTINCT compound) AS compound_count
FROM membership JOIN accepted_discussion ON compound = member
WHERE class_term = {chebi:24431} OR class_term IN (FROM below_root)
GROUP BY class_term
