SELECT index_url, modified,
    nullif(fields[list_position(column_names, 'institution')], '') AS institution,
    count(*) AS n_lines,
    nullif(arg_min(fields[1], place), '') AS first_file
FROM index_lines
WHERE modified IS NOT NULL AND kind = 'data' AND len(fields) = len(column_names)
GROUP BY 1, 2, 3
