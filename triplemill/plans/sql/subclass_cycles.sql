SELECT s AS class_term, min(o) AS representative, count(*) AS group_size
FROM (SELECT s, o FROM ancestor INTERSECT SELECT o, s FROM ancestor)
GROUP BY s
