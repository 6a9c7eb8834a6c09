WITH restricted AS (
    SELECT s AS restriction, a.o AS property, b.o AS filler
    FROM fact AS a JOIN fact AS b USING (s) WHERE a.p = {owl:onProperty} AND b.p = {owl:allValuesFrom}
),
concluded(member, class_term) AS (
    SELECT DISTINCT o, filler
    FROM restricted JOIN membership ON class_term = restriction JOIN fact ON p = property AND s = member
    WHERE o NOT LIKE '"%'
)
SELECT concluded.*, typed.member IS NULL AS is_new FROM concluded LEFT JOIN typed USING (member, class_term)
