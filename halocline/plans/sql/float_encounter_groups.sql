WITH RECURSIVE
links AS (SELECT DISTINCT platform_a, platform_b FROM contemporaries WHERE distance_km <= 50),
reachable(platform_number, other) AS (
    SELECT DISTINCT platform_number, platform_number FROM stored_profiles
    UNION
    SELECT platform_number, platform_b FROM reachable JOIN links ON platform_a = other
),
members AS (SELECT platform_number, min(other) AS group_id FROM reachable GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(*) FROM links WHERE platform_a = platform_number) AS n_links
FROM members
