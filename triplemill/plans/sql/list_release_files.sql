SELECT request_id, entry_path FROM resolved JOIN entry ON folder = release_path
WHERE regexp_full_match(entry_path, '.*/[a-z_]+_[0-9]+\.ttl')
