WITH restricted AS (
    SELECT s AS restriction, a.o AS property, b.o AS filler
    FROM fact AS a JOIN fact AS b USING (s) WHERE a.p = {owl:onProperty} AND b.p = {owl:hasValue}
),
concluded(s, p, o) AS (
    SELECT s, {rdf:type}, restriction FROM fact JOIN restricted ON property = p AND filler = o
    UNION
    SELECT member, property, filler FROM membership JOIN restricted ON restriction = class_term WHERE property LIKE '<%'
)
SELECT concluded.*, fact.s IS NULL AS is_new FROM concluded LEFT JOIN fact USING (s, p, o)
