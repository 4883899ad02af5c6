WITH marked AS (SELECT *, path IN (SELECT path FROM entries) AS listed FROM archive_files)
SELECT stray.path, octet_length(stray.content) AS n_bytes,
    count(original.path) AS n_listed_copies, min(original.path) AS copy_of
FROM marked stray LEFT JOIN (FROM marked WHERE listed) original ON original.content = stray.content
WHERE NOT stray.listed
GROUP BY 1, 2
