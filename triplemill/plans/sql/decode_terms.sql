WITH decoded AS (
    SELECT term, CASE term[1] WHEN '<' THEN 'iri' WHEN '_' THEN 'blank' ELSE 'literal' END AS kind,
        CASE term[1]
            WHEN '<' THEN term[2:-2]
            WHEN '"' THEN coalesce(array_to_string([
                CASE piece
                    WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) WHEN '\t' THEN chr(9)
                    WHEN '\"' THEN '"' WHEN '\\' THEN '\' ELSE piece
                END
                FOR piece IN regexp_extract_all(regexp_extract(term, '^"(.*)"', 1), '\\.|[^\\]+')
            ], ''), '')
        END AS term_text
    FROM (SELECT DISTINCT unnest([s, p, o]) AS term FROM triples)
)
SELECT *, nullif(regexp_extract(term, '"@([^"]+)$', 1), '') AS lang,
    nullif(regexp_extract(term, '"\^\^<([^"]+)>$', 1), '') AS datatype_iri,
    regexp_extract(term_text, '(?s)http://obo\.example/obo/CHEBI_(.*)', 1) AS class_id
FROM decoded
