SELECT e.path, date_update,
    CASE WHEN f.path IS NULL THEN 'not_found'
        WHEN content IS NULL THEN 'failed' ELSE 'fetched' END AS status,
    octet_length(content) AS n_bytes,
    sha256(content) AS sha256
FROM global_entries e LEFT JOIN archive_files f ON f.path = e.path
