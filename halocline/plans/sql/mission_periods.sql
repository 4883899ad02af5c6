WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY platform_number ORDER BY cycle_number)
        - row_number() OVER (PARTITION BY platform_number,
        config_mission_number ORDER BY cycle_number) AS run
    FROM current_profiles
    WHERE cycle_number <> 99999 AND config_mission_number <> 99999
)
SELECT platform_number,
    row_number() OVER (PARTITION BY platform_number ORDER BY min(cycle_number))::INTEGER
        AS period_no,
    config_mission_number, min(cycle_number) AS first_cycle, max(cycle_number) AS last_cycle,
    count(*) AS n_profiles, max(max_pres) AS max_pres
FROM runs
GROUP BY platform_number, config_mission_number, run
