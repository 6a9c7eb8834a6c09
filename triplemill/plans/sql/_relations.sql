fact AS (SELECT DISTINCT s, p, o FROM triples),
typed AS (SELECT s AS member, o AS class_term FROM fact WHERE p = {rdf:type}),
chemical AS (SELECT * FROM typed WHERE starts_with(class_term, '<http://obo.example/obo/CHEBI_')),
parent AS (SELECT s, o FROM fact WHERE p = {rdfs:subClassOf}),
ancestor(s, o) AS (
    SELECT s, o FROM parent
    UNION SELECT ancestor.s, parent.o FROM ancestor JOIN parent ON parent.s = ancestor.o
),
membership AS (
    SELECT member, class_term FROM typed
    UNION SELECT member, ancestor.o FROM typed JOIN ancestor ON ancestor.s = class_term
),
below_root AS (SELECT s AS class_term FROM ancestor WHERE o = {chebi:24431}),
class_level(depth, class_term) AS (
    SELECT 1, s FROM parent WHERE o = {chebi:24431}
    UNION SELECT depth + 1, s FROM class_level JOIN parent ON o = class_term WHERE depth < 10
),
mid_sized AS (
    SELECT class_term, count(*) AS member_count
    FROM membership JOIN below_root USING (class_term)
    GROUP BY class_term HAVING count(*) BETWEEN 2 AND 1000
),
discussion AS (SELECT s AS compound, o AS publication FROM fact WHERE p = {cito:isDiscussedBy}),
heading AS (SELECT s AS publication, o AS subject_term FROM fact WHERE p = {fabio:hasSubjectTerm}),
held AS (SELECT s AS holder, o AS tree_number FROM fact WHERE p = {meshv:treeNumber}),
route AS (
    SELECT publication, tree_number, true AS is_direct FROM heading JOIN held ON holder = subject_term
    UNION ALL
    SELECT publication, tree_number, false
    FROM heading JOIN fact ON s = subject_term AND p = {meshv:hasDescriptor} JOIN held ON holder = o
),
active_topic AS (
    SELECT member AS descriptor FROM typed WHERE class_term = {meshv:TopicalDescriptor}
    INTERSECT SELECT s FROM fact WHERE p = {meshv:active} AND o = '"1"^^' || {xsd:integer}
),
qualifying AS (
    SELECT descriptor, tree_number FROM held JOIN active_topic ON descriptor = holder
    WHERE regexp_full_match(tree_number, '".*[ABCDFGIJ].*"(@[a-z0-9-]+)?')
),
indexed AS (SELECT DISTINCT publication, descriptor FROM route JOIN qualifying USING (tree_number)),
accepted_discussion AS (SELECT * FROM discussion WHERE publication IN (SELECT publication FROM indexed)),
identity_link AS (
    SELECT unnest([s, o]) AS s, unnest([o, s]) AS o FROM fact WHERE p = {owl:sameAs} AND s <> o AND o NOT LIKE '"%'
),
same(term, other) AS (
    SELECT s, o FROM identity_link
    UNION SELECT term, o FROM same JOIN identity_link ON s = other
),
alias_group AS (SELECT term, min(other) AS representative, count(*) AS group_size FROM same GROUP BY term),
entry AS (
    SELECT *, regexp_replace(entry_path, '/[^/]*$', '') AS folder, regexp_extract(entry_path, '[^/]*$') AS entry_name
    FROM store_entries
),
latest AS (
    SELECT folder AS db_path, entry_name, modified_at, count(*) OVER (PARTITION BY folder) AS release_count
    FROM entry WHERE is_dir
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, entry_name DESC) = 1
),
resolved AS (
    SELECT request_id, coalesce(release_name, entry_name) AS release_used,
        '/rdf/' || category || '/' || db_name || '/' || coalesce(release_name, entry_name) AS release_path
    FROM release_requests LEFT JOIN latest ON db_path = '/rdf/' || category || '/' || db_name
)
