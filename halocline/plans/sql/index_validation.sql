WITH checked AS (
    SELECT index_url, place, unnest([
        CASE WHEN updated_at IS NULL THEN 'unreal_update' END,
        CASE WHEN fields[2] <> '' AND measured_at IS NULL THEN 'bad_date' END,
        CASE WHEN measured_at > updated_at THEN 'date_after_update' END,
        CASE WHEN fields[3] = '' AND fields[4] = '' THEN NULL
            WHEN regexp_full_match(fields[3], '-?[0-9]+(\.[0-9]+)?')
                AND regexp_full_match(fields[4], '-?[0-9]+(\.[0-9]+)?')
                AND abs(try_cast(fields[3] AS DOUBLE)) <= 90
                AND abs(try_cast(fields[4] AS DOUBLE)) <= 180 THEN NULL
            ELSE 'bad_position' END,
        CASE WHEN turn > 1 THEN 'repeated_file' END
    ]) AS problem
    FROM (
        SELECT *, row_number() OVER (PARTITION BY index_url, fields[1] ORDER BY place) AS turn
        FROM global_entries
    )
)
SELECT index_url, place AS byte_offset, problem, false AS rejected
FROM checked WHERE problem IS NOT NULL
UNION ALL
SELECT index_url, place,
    CASE WHEN root IS NULL THEN 'no_root' WHEN len(fields) <> 8 THEN 'field_count'
        WHEN fields[1] = '' THEN 'empty_file' ELSE 'bad_update' END,
    true
FROM index_lines ANTI JOIN global_entries USING (index_url, place)
WHERE modified IS NULL AND kind = 'data'
