SELECT (floor(map_lat / 5) * 5)::INTEGER AS cell_lat, (floor(map_lon / 5) * 5)::INTEGER AS cell_lon,
    month(observed_at)::INTEGER AS month, i.pres,
    count(DISTINCT platform_number) AS n_floats,
    count(i.temp) AS n_temp, avg(i.temp) AS mean_temp, stddev_samp(i.temp) AS sd_temp,
    count(i.psal) AS n_psal, avg(i.psal) AS mean_psal
FROM fixes JOIN interpolated i USING (platform_number, cycle_number)
GROUP BY 1, 2, 3, 4
