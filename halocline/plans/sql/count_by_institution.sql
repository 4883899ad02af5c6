SELECT nullif(fields[list_position(column_names, 'institution')], '') AS institution,
    count(*) AS n_lines
FROM index_lines
WHERE modified IS NULL AND kind = 'data' AND len(fields) = len(column_names)
GROUP BY ALL
