SELECT index_url, modified,
    nullif(fields[list_position(column_names, 'file')], '') AS file,
    nullif(fields[list_position(column_names, 'date')], '') AS date,
    nullif(fields[list_position(column_names, 'latitude')], '') AS latitude,
    nullif(fields[list_position(column_names, 'longitude')], '') AS longitude,
    nullif(fields[list_position(column_names, 'ocean')], '') AS ocean,
    nullif(fields[list_position(column_names, 'profiler_type')], '') AS profiler_type,
    nullif(fields[list_position(column_names, 'institution')], '') AS institution,
    nullif(fields[list_position(column_names, 'date_update')], '') AS date_update
FROM index_lines
WHERE kind = 'data' AND len(fields) = len(column_names)
