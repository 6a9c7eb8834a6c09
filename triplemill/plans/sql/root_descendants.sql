WITH RECURSIVE walk(depth, class_term) AS (
    SELECT 1, s FROM parent WHERE o = {chebi:24431}
    UNION
    SELECT depth + 1, s FROM walk JOIN parent ON o = class_term
    WHERE depth < (SELECT max(n) FROM (SELECT count(*) AS n FROM ancestor GROUP BY s))
)
SELECT class_term, min(depth) AS min_depth FROM walk GROUP BY class_term
