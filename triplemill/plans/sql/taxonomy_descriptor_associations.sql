SELECT class_term AS taxon, descriptor, count(DISTINCT publication) AS publication_count
FROM membership JOIN discussion ON compound = member JOIN indexed USING (publication)
WHERE starts_with(class_term, '<http://obo.example/obo/CHEMTAX_')
GROUP BY ALL
