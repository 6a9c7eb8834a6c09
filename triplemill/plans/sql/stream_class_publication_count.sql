WITH known AS (SELECT s, p, o FROM triples UNION SELECT s, p, o FROM triple_feed),
accepted_holder AS (
    SELECT s FROM known WHERE p = {meshv:treeNumber} AND o IN (
        SELECT o FROM known
        WHERE p = {meshv:treeNumber} AND regexp_full_match(o, '".*[ABCDFGIJ].*"(@[a-z0-9-]+)?')
            AND s IN (SELECT s FROM known WHERE p = {rdf:type} AND o = {meshv:TopicalDescriptor})
            AND s IN (SELECT s FROM known WHERE p = {meshv:active} AND o = '"1"^^' || {xsd:integer})
    )
),
accepted AS (
    SELECT s FROM known WHERE p = {fabio:hasSubjectTerm} AND o IN (
        FROM accepted_holder UNION SELECT s FROM known WHERE p = {meshv:hasDescriptor} AND o IN (FROM accepted_holder)
    )
)
SELECT regexp_extract(kind.o, 'CHEBI_(.*)>', 1) AS class_id, count(DISTINCT link.o) AS publication_count
FROM known AS kind JOIN known AS link USING (s)
WHERE kind.p = {rdf:type} AND starts_with(kind.o, '<http://obo.example/obo/CHEBI_')
    AND link.p = {cito:isDiscussedBy} AND link.o IN (FROM accepted)
GROUP BY kind.o
