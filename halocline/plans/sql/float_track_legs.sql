WITH steps AS (
    SELECT *, lag(cycle_number) OVER track AS from_cycle, juld - lag(juld) OVER track AS days,
        lag(place) OVER track AS origin
    FROM globe_fixes
    WINDOW track AS (PARTITION BY platform_number ORDER BY juld, cycle_number)
),
legs AS (
    SELECT *, 2 * 6371 * atan2(
        list_distance(origin, place), list_distance(origin, [-place[1], -place[2], -place[3]])
    ) AS distance_km
    FROM steps
    WHERE from_cycle IS NOT NULL
)
SELECT platform_number, cycle_number, from_cycle, days, distance_km,
    distance_km / nullif(days, 0) AS km_per_day,
    sum(distance_km) OVER (PARTITION BY platform_number ORDER BY juld, cycle_number) AS total_km
FROM legs
