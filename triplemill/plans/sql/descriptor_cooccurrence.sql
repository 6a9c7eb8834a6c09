SELECT a.descriptor AS descriptor_a, b.descriptor AS descriptor_b, count(*) AS publication_count
FROM indexed AS a JOIN indexed AS b USING (publication) WHERE a.descriptor < b.descriptor
GROUP BY ALL
