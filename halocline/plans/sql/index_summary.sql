SELECT l.index_url, l.modified, l.root,
    count(*) FILTER (kind = 'comment') + 1 AS header_line_count,
    count(*) FILTER (kind = 'data') AS n_data_lines,
    count(e.path) AS n_entries,
    max(e.date_update) AS latest_update
FROM index_lines l LEFT JOIN entries e
    ON e.index_url = l.index_url AND e.modified IS NOT DISTINCT FROM l.modified
        AND e.place = l.place
GROUP BY ALL
