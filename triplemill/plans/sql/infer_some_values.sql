WITH restricted AS (
    SELECT s AS restriction, a.o AS property, b.o AS filler
    FROM fact AS a JOIN fact AS b USING (s) WHERE a.p = {owl:onProperty} AND b.p = {owl:someValuesFrom}
)
SELECT s AS member, restriction, count(DISTINCT o) AS witness_count
FROM restricted JOIN membership ON class_term = filler JOIN fact ON p = property AND o = membership.member
GROUP BY s, restriction
