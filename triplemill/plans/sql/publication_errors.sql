SELECT publication,
    CASE
        WHEN publication NOT IN (SELECT publication FROM heading) THEN 'no_subject_term'
        WHEN publication NOT IN (SELECT publication FROM route) THEN 'no_tree_number'
        ELSE 'not_qualifying'
    END AS reason,
    count(*) AS compound_count
FROM discussion WHERE publication NOT IN (SELECT publication FROM indexed)
GROUP BY publication
