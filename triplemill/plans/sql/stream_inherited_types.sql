WITH RECURSIVE known AS (SELECT s, p, o FROM triples UNION SELECT s, p, o FROM triple_feed),
final_membership(member, class_term) AS (
    SELECT s, o FROM known WHERE p = {rdf:type}
    UNION SELECT member, o FROM final_membership JOIN known ON s = class_term AND p = {rdfs:subClassOf}
)
FROM final_membership EXCEPT FROM membership
