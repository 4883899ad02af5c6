SELECT platform_number, cycle_number, platform_b AS other_platform, cycle_b AS other_cycle,
    distance_km
FROM globe_fixes LEFT JOIN contemporaries ON platform_a = platform_number AND cycle_a = cycle_number
QUALIFY row_number() OVER (
    PARTITION BY platform_number, cycle_number ORDER BY distance_km, platform_b, cycle_b
) = 1
