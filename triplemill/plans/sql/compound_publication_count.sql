SELECT compound, count(*) AS linked_count,
    count(*) FILTER (publication IN (SELECT publication FROM heading)) AS indexed_count,
    count(*) FILTER (publication IN (SELECT publication FROM indexed)) AS accepted_count
FROM discussion GROUP BY compound
