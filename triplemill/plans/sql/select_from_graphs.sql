SELECT DISTINCT s, p, o FROM triples
WHERE g IN ('links', 'endpoints', 'reference', 'thesaurus', 'compound', 'ontology')
