WITH RECURSIVE reaches(member, class_term) AS (
    FROM typed
    UNION SELECT reaches.member, typed.class_term FROM reaches JOIN typed ON typed.member = reaches.class_term
),
walk(member, class_term, steps) AS (
    SELECT *, 1 FROM typed
    UNION
    SELECT walk.member, typed.class_term, steps + 1 FROM walk JOIN typed ON typed.member = walk.class_term
    WHERE steps < (SELECT max(n) FROM (SELECT count(*) AS n FROM reaches GROUP BY member))
)
SELECT member, class_term, min(steps) AS min_steps FROM walk GROUP BY ALL
