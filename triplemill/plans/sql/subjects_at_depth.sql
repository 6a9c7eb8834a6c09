WITH RECURSIVE walk(property_term, target_term, depth, subject_term, steps) AS (
    SELECT *, target, 0
    FROM (VALUES ({rdfs:subClassOf}, {chebi:24431}, 3), ({meshv:broaderDescriptor}, {term:D2}, 2)) AS t(p, target, n)
    UNION
    SELECT property_term, target_term, depth, s, steps + 1
    FROM walk JOIN fact ON p = property_term AND o = subject_term WHERE steps < depth
)
SELECT * EXCLUDE (steps) FROM walk WHERE steps = depth
