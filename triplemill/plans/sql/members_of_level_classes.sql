WITH RECURSIVE walk(class_term, member, type_steps) AS (
    SELECT class_term, class_term, 0 FROM class_level WHERE depth = 3
    UNION
    SELECT walk.class_term, typed.member, type_steps + 1
    FROM walk JOIN typed ON typed.class_term = walk.member WHERE type_steps < 3
)
SELECT * FROM walk WHERE type_steps > 0
