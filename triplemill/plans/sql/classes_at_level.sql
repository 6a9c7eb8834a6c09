SELECT depth, class_term FROM class_level
WHERE depth IN (0, 1, 3) AND class_term IN (SELECT class_term FROM typed)
