SELECT platform_number, cycle_number, level, observed_at, latitude, longitude,
    levels.pres, levels.temp, levels.psal
FROM fixes JOIN levels USING (platform_number, cycle_number)
WHERE latitude BETWEEN -60 AND 30 AND (longitude >= 60 OR longitude <= -120)
    AND observed_at >= TIMESTAMP '2019-07-01' AND observed_at < TIMESTAMP '2022-01-01'
    AND levels.pres BETWEEN 0 AND 500 AND coalesce(levels.temp, levels.psal) IS NOT NULL
