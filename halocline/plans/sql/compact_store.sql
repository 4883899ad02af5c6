SELECT platform_number, cycle_number, record_id, date_update, juld, latitude, longitude,
    len(pres)::INTEGER AS n_levels, n_records, n_versions
FROM current_profiles JOIN (
    SELECT platform_number, cycle_number, count(*) AS n_records,
        count(DISTINCT date_update) AS n_versions
    FROM stored_profiles
    GROUP BY ALL
) USING (platform_number, cycle_number)
