SELECT (3 - grouping(project_name) - grouping(platform_type) - grouping(year))::INTEGER AS depth,
    project_name, platform_type, year,
    count(*) AS n_profiles, count(DISTINCT platform_number) AS n_floats,
    sum(len(pres))::BIGINT AS n_levels
FROM (SELECT *, year(observed_at)::INTEGER AS year FROM current_profiles)
GROUP BY ROLLUP (project_name, platform_type, year)
HAVING count(*) > 0
