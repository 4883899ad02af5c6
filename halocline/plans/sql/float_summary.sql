WITH lives AS (
    SELECT platform_number, count(*) AS n_profiles,
        count(observed_at) FILTER (has_position) AS n_fixes,
        min(observed_at) AS first_seen, max(observed_at) AS last_seen, max(max_pres) AS max_pres
    FROM current_profiles
    GROUP BY platform_number
),
last_fixes AS (
    SELECT platform_number, cycle_number AS last_cycle, latitude, longitude, platform_type,
        project_name
    FROM fixes
    QUALIFY row_number() OVER (
        PARTITION BY platform_number ORDER BY juld DESC, cycle_number DESC
    ) = 1
)
SELECT * FROM lives LEFT JOIN last_fixes USING (platform_number)
