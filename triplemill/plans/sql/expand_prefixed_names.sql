WITH expanded AS (
    SELECT s, o AS xref, '<' || ns_iri || regexp_extract(o, '^"[^:]*:(.*)"$', 1) || '>' AS iri
    FROM (SELECT *, CASE WHEN o LIKE '"%:%"' THEN split_part(o[2:], ':', 1) END AS prefix_name FROM fact)
    LEFT JOIN prefix_map USING (prefix_name)
    WHERE p = {oboInOwl:hasDbXref}
)
SELECT *, coalesce(iri IN (SELECT s FROM fact), false) AS is_described FROM expanded
