SELECT zoom::INTEGER AS zoom,
    floor((map_lon + 180) / 360 * 2 ** zoom)::INTEGER AS tile_x,
    floor((1 - asinh(tan(radians(greatest(-85,
    least(85, latitude))))) / pi()) / 2 * 2 ** zoom)::INTEGER
        AS tile_y,
    count(*) AS n_profiles, count(DISTINCT platform_number) AS n_floats,
    max(observed_at) AS last_seen
FROM (SELECT *, unnest(range(11)) AS zoom FROM fixes)
GROUP BY 1, 2, 3
