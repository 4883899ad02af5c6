SELECT floor(temp * 2) / 2 AS temp_bin, floor(psal * 8) / 8 AS psal_bin,
    count(*) AS n_levels,
    count(DISTINCT (platform_number, cycle_number)) AS n_profiles,
    count(DISTINCT platform_number) AS n_floats,
    avg(pres) AS mean_pres
FROM levels
WHERE pres IS NOT NULL AND temp IS NOT NULL AND psal IS NOT NULL
GROUP BY 1, 2
