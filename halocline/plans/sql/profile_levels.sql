SELECT platform_number, cycle_number, level, observed_at,
    CASE WHEN has_position THEN latitude END AS latitude,
    CASE WHEN has_position THEN longitude END AS longitude,
    levels.pres, levels.temp, levels.psal
FROM current_profiles JOIN levels USING (platform_number, cycle_number)
