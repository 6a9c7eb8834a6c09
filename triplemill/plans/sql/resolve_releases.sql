SELECT *, coalesce(release_path IN (SELECT entry_path FROM store_entries WHERE is_dir), false) AS is_found
FROM resolved
