SELECT reported + later::INTEGER AS day,
    count(DISTINCT platform_number) AS n_active,
    count(*) FILTER (later = 0) AS n_profiles,
    count(DISTINCT platform_number) FILTER (later = 0 AND reported = launched) AS n_new
FROM (
    SELECT *, unnest(range(30)) AS later
    FROM (
        SELECT platform_number, observed_at::DATE AS reported,
            min(observed_at::DATE) OVER (PARTITION BY platform_number) AS launched
        FROM current_profiles
        WHERE observed_at IS NOT NULL
    )
)
GROUP BY 1
