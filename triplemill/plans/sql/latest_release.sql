SELECT entry_path AS db_path, entry_name AS release_name, latest.modified_at, coalesce(release_count, 0) AS release_count
FROM store_entries LEFT JOIN latest ON latest.db_path = entry_path
WHERE is_dir AND regexp_full_match(entry_path, '/rdf/[^/]+/[^/]+')
