SELECT string_split(fields[1], '/')[1] AS centre,
    string_split(fields[1], '/')[2] AS float_folder,
    count(*) AS n_entries,
    count(DISTINCT fields[1]) AS n_files,
    count(DISTINCT fields[1]) FILTER (file_name[1] = 'D') AS n_reviewed,
    max(date_update) AS latest_update,
    last(file_name ORDER BY date_update, file_name) AS latest_file
FROM global_entries
GROUP BY 1, 2
