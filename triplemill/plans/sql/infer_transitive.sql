WITH RECURSIVE concluded(s, p, o) AS (
    SELECT s, p, o FROM fact JOIN typed ON member = p AND class_term = {owl:TransitiveProperty}
    UNION SELECT concluded.s, fact.p, fact.o FROM concluded JOIN fact ON fact.p = concluded.p AND fact.s = concluded.o
)
SELECT concluded.*, fact.s IS NULL AS is_new FROM concluded LEFT JOIN fact USING (s, p, o)
