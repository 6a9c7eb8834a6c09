SELECT publication, tree_number, count(*) FILTER (is_direct) AS direct_routes,
    count(*) FILTER (NOT is_direct) AS indirect_routes
FROM route GROUP BY ALL
