WITH RECURSIVE falls_under(publication, descriptor) AS (
    FROM indexed
    UNION SELECT publication, o FROM falls_under JOIN fact ON s = descriptor AND p = {meshv:broaderDescriptor}
)
SELECT descriptor, count(indexed.publication) AS direct_count, count(*) AS total_count
FROM falls_under LEFT JOIN indexed USING (publication, descriptor)
GROUP BY ALL
