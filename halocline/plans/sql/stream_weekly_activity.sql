SELECT updated_at::DATE - to_days(age::INTEGER) AS window_start, project_name,
    count(*) AS n_records, count(DISTINCT platform_number) AS n_floats,
    sum(len(pres))::BIGINT AS n_levels
FROM (
    SELECT *, try_strptime(date_update, '%Y%m%d%H%M%S') AS updated_at, unnest(range(7)) AS age
    FROM stored_profiles
    WHERE regexp_full_match(date_update, '[0-9]{12}[0-5][0-9]')
)
WHERE year(updated_at) BETWEEN 1950 AND 2999
GROUP BY 1, 2
