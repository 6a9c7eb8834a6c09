WITH keyed AS (
    SELECT p, s AS holder, o AS term, true AS functional
    FROM fact JOIN typed ON member = p AND class_term = {owl:FunctionalProperty} WHERE o NOT LIKE '"%'
    UNION ALL
    SELECT p, o, s, false FROM fact JOIN typed ON member = p AND class_term = {owl:InverseFunctionalProperty}
)
SELECT a.term AS term_a, b.term AS term_b, bool_or(functional) AS by_functional,
    bool_or(NOT functional) AS by_inverse_functional
FROM keyed AS a JOIN keyed AS b USING (p, holder, functional) WHERE a.term < b.term
GROUP BY ALL
