SELECT publication, count(DISTINCT tree_number) AS tree_number_count,
    publication IN (SELECT publication FROM discussion) AS has_compound
FROM route JOIN qualifying USING (tree_number)
GROUP BY publication
