WITH RECURSIVE chosen AS (
    SELECT DISTINCT s, p, o FROM triples
    WHERE g IN ('links', 'endpoints', 'reference', 'thesaurus', 'compound', 'ontology')
),
descendant(class_term) AS (
    SELECT s FROM chosen WHERE p = {rdfs:subClassOf} AND o = {chebi:24431}
    UNION SELECT s FROM descendant JOIN chosen ON p = {rdfs:subClassOf} AND o = class_term
),
reaches(member, class_term) AS (
    SELECT s, o FROM chosen WHERE p = {rdf:type}
    UNION SELECT member, o FROM reaches JOIN chosen ON p = {rdf:type} AND s = class_term
),
selected AS (
    SELECT class_term FROM reaches JOIN descendant USING (class_term) WHERE class_term LIKE '<%'
    GROUP BY class_term HAVING count(*) BETWEEN 2 AND 1000
),
accepted_holder AS (
    SELECT s FROM chosen WHERE p = {meshv:treeNumber} AND o IN (
        SELECT o FROM chosen
        WHERE p = {meshv:treeNumber} AND regexp_full_match(o, '".*[ABCDFGIJ].*"(@[a-z0-9-]+)?')
            AND s IN (SELECT s FROM chosen WHERE p = {rdf:type} AND o = {meshv:TopicalDescriptor})
            AND s IN (SELECT s FROM chosen WHERE p = {meshv:active} AND o = '"1"^^' || {xsd:integer})
    )
),
accepted AS (
    SELECT s FROM chosen WHERE p = {fabio:hasSubjectTerm} AND o IN (
        FROM accepted_holder UNION SELECT s FROM chosen WHERE p = {meshv:hasDescriptor} AND o IN (FROM accepted_holder)
    )
)
SELECT class_term, regexp_extract(class_term, 'http://obo\.example/obo/CHEBI_(.*)>', 1) AS class_id,
    count(DISTINCT o) AS publication_count
FROM selected JOIN reaches USING (class_term) JOIN chosen ON p = {cito:isDiscussedBy} AND s = member
WHERE o IN (FROM accepted)
GROUP BY class_term
ORDER BY class_id, class_term
