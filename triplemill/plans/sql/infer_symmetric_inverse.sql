WITH opposite(p, q) AS (
    SELECT member, member FROM typed WHERE class_term = {owl:SymmetricProperty}
    UNION SELECT unnest([s, o]), unnest([o, s]) FROM fact WHERE p = {owl:inverseOf}
),
concluded(s, p, o) AS (SELECT DISTINCT o, q, s FROM fact JOIN opposite USING (p) WHERE o NOT LIKE '"%' AND q LIKE '<%')
SELECT concluded.*, fact.s IS NULL AS is_new FROM concluded LEFT JOIN fact USING (s, p, o)
