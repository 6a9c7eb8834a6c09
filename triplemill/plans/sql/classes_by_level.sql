SELECT depth, class_term, depth = min(depth) OVER (PARTITION BY class_term) AS is_first
FROM class_level WHERE class_term IN (SELECT class_term FROM typed)
