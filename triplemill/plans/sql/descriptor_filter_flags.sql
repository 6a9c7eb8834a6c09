SELECT holder AS descriptor, tree_number,
    regexp_full_match(tree_number, '".*[ABCDFGIJ].*"(@[a-z0-9-]+)?') AS letter_match,
    holder IN (FROM active_topic) AS active_by_term,
    holder IN (
        SELECT s FROM fact WHERE p = {meshv:active} AND (
            o IN ('"true"^^' || {xsd:boolean}, '"1"^^' || {xsd:boolean})
            OR regexp_full_match(o, '"\+?0*1"\^\^' || {xsd:integer})
            OR regexp_full_match(o, '"\+?0*1(\.0*)?"\^\^' || {xsd:decimal})
            OR regexp_full_match(o, '"[0-9.eE+-]+"\^\^' || {xsd:double}) AND TRY_CAST(split_part(o, '"', 2) AS DOUBLE) = 1
        )
    ) AS active_by_value
FROM held JOIN typed ON member = holder AND class_term = {meshv:TopicalDescriptor}
