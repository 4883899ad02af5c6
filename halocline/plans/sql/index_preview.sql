SELECT index_url, modified,
    row_number() OVER (PARTITION BY index_url, modified ORDER BY place)::INTEGER AS row_no,
    fields[1] AS file,
    replace(line, ',', '') AS joined
FROM index_lines
WHERE kind = 'data'
QUALIFY row_no <= 3
