WITH legs AS (
    SELECT platform_number, map_lat, map_lon, latitude, longitude, place,
        lead(latitude) OVER track AS end_lat, lead(longitude) OVER track AS end_lon,
        lead(place) OVER track AS goal, lead(juld) OVER track - juld AS days
    FROM fixes JOIN globe_fixes USING (platform_number, cycle_number, juld)
    WINDOW track AS (PARTITION BY platform_number ORDER BY juld, cycle_number)
)
SELECT (floor(map_lat / 5) * 5)::INTEGER AS cell_lat, (floor(map_lon / 5) * 5)::INTEGER AS cell_lon,
    count(*) AS n_legs,
    count(DISTINCT platform_number) AS n_floats,
    sum(radians((end_lon - longitude + 540) % 360 - 180) * cos(radians((latitude + end_lat) / 2)))
        * 6371 / sum(days) AS east_km_per_day,
    sum(radians(end_lat - latitude)) * 6371 / sum(days) AS north_km_per_day
FROM legs
WHERE days <= 30 AND 2 * 6371 * asin(least(1, list_distance(place, goal) / 2)) < 100 * days
GROUP BY 1, 2
