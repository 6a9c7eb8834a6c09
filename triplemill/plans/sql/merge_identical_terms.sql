SELECT coalesce(a.representative, fact.s) AS s, p, coalesce(b.representative, fact.o) AS o, count(*) AS merged_count
FROM fact LEFT JOIN alias_group AS a ON a.term = fact.s LEFT JOIN alias_group AS b ON b.term = fact.o
WHERE p <> {owl:sameAs}
GROUP BY ALL
