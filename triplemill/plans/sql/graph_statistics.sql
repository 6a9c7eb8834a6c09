SELECT g, p, count(*) AS row_count, count(DISTINCT (s, o)) AS triple_count,
    count(DISTINCT s) AS subject_count, count(DISTINCT o) AS object_count,
    count(DISTINCT (s, o)) FILTER (starts_with(o, '"')) AS literal_count,
    count(DISTINCT (s, o)) FILTER (starts_with(s, '_:') OR starts_with(o, '_:')) AS blank_count,
    max(fanout) AS max_fanout
FROM (SELECT *, count(DISTINCT o) OVER (PARTITION BY g, p, s) AS fanout FROM triples)
GROUP BY ALL
