SELECT row_number() OVER (ORDER BY date_update, path) - 1 AS position, path, date_update
FROM global_entries
