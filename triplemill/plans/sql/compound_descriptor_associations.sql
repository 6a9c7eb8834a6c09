SELECT compound, descriptor, count(*) AS publication_count
FROM discussion JOIN indexed USING (publication) GROUP BY ALL
