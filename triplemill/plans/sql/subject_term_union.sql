SELECT publication, subject_term, tree_number FROM heading JOIN held ON holder = subject_term
UNION ALL BY NAME
SELECT publication, subject_term, d.o AS descriptor, q.o AS qualifier
FROM heading
JOIN fact AS d ON d.s = subject_term AND d.p = {meshv:hasDescriptor}
JOIN fact AS q ON q.s = subject_term AND q.p = {meshv:hasQualifier}
