WITH concluded AS (
    SELECT if(axiom.p = {rdfs:domain}, fact.s, fact.o) AS member, axiom.o AS class_term,
        bool_or(axiom.p = {rdfs:domain}) AS by_domain, bool_or(axiom.p = {rdfs:range}) AS by_range
    FROM fact JOIN fact AS axiom ON axiom.s = fact.p AND axiom.p IN ({rdfs:domain}, {rdfs:range})
    GROUP BY ALL
)
SELECT concluded.*, typed.member IS NULL AS is_new
FROM concluded LEFT JOIN typed USING (member, class_term) WHERE member NOT LIKE '"%'
