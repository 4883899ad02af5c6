SELECT platform_number, below + 1 AS first_missing, cycle_number - 1 AS last_missing,
    cycle_number - below - 1 AS n_missing
FROM (
    SELECT *, lag(cycle_number) OVER (PARTITION BY platform_number ORDER BY cycle_number) AS below
    FROM stored_profiles
    WHERE cycle_number >= 0 AND cycle_number <> 99999
)
WHERE cycle_number - below > 1
