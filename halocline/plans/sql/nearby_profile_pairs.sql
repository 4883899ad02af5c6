SELECT pair.*, a.psal AS psal_a, b.psal AS psal_b
FROM contemporaries pair
    LEFT JOIN (FROM interpolated WHERE pres = 500) a
        ON a.platform_number = platform_a AND a.cycle_number = cycle_a
    LEFT JOIN (FROM interpolated WHERE pres = 500) b
        ON b.platform_number = platform_b AND b.cycle_number = cycle_b
WHERE platform_a < platform_b AND distance_km <= 50
