SELECT * FROM (
    SELECT coalesce(a.other, fact.s) AS s, p, coalesce(b.other, fact.o) AS o
    FROM fact LEFT JOIN same AS a ON a.term = fact.s LEFT JOIN same AS b ON b.term = fact.o
    WHERE p <> {owl:sameAs}
    UNION SELECT term, {owl:sameAs}, other FROM same WHERE term <> other
)
WHERE s <> o OR p NOT IN ({rdfs:subClassOf}, {rdfs:subPropertyOf}, {owl:equivalentClass}, {owl:equivalentProperty})
EXCEPT SELECT * FROM fact
