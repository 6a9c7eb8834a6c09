WITH RECURSIVE family(narrower, equivalent, kind) AS (
    VALUES ({rdfs:subClassOf}, {owl:equivalentClass}, {owl:Class}),
        ({rdfs:subPropertyOf}, {owl:equivalentProperty}, {rdf:Property})
),
link AS (FROM fact WHERE o NOT LIKE '"%'),
step(s, p, o) AS (
    SELECT s, narrower, o FROM link JOIN family ON p = narrower
    UNION SELECT unnest([s, o]), narrower, unnest([o, s]) FROM link JOIN family ON p = equivalent
    UNION SELECT s, narrower, o FROM link JOIN typed ON member = s JOIN family ON kind = class_term WHERE p = {owl:sameAs}
),
chain(s, p, o) AS (
    FROM step
    UNION SELECT chain.s, step.p, step.o FROM chain JOIN step ON step.p = chain.p AND step.s = chain.o
),
concluded AS (
    FROM chain
    UNION SELECT s, equivalent, o FROM (FROM chain INTERSECT SELECT o, p, s FROM chain) JOIN family ON p = narrower
)
SELECT concluded.*, fact.s IS NULL AS is_new FROM concluded LEFT JOIN fact USING (s, p, o) WHERE s <> o
