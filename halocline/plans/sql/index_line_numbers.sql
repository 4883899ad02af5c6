SELECT index_url, row_number() OVER (PARTITION BY index_url ORDER BY place) - 1 AS line_no, kind,
    line
FROM index_lines
WHERE modified IS NULL
