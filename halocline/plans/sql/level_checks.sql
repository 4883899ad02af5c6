WITH screened AS (
    SELECT *,
        list_filter(pres, lambda x: x BETWEEN 0 AND 12000) AS p,
        list_filter(temp, lambda x: x BETWEEN -2.5 AND 40) AS t,
        list_filter(psal, lambda x: x BETWEEN 2 AND 41) AS s,
        len(list_filter(pres || temp || psal, lambda x: x IS NULL OR isnan(x) OR x = 99999))
            AS missing
    FROM current_profiles
)
SELECT platform_number, cycle_number,
    len(pres)::INTEGER AS n_levels,
    missing::INTEGER AS n_missing,
    (len(pres || temp || psal) - len(p || t || s) - missing)::INTEGER AS n_out_of_range,
    len(list_filter(range(2, len(p) + 1), lambda i: p[i] <= list_max(p[1:i - 1])))::INTEGER
        AS n_inversions,
    len(list_filter(range(2, len(t)), lambda i:
        t[i] - greatest(t[i - 1], t[i + 1]) > 2 OR least(t[i - 1], t[i + 1]) - t[i] > 2
    ))::INTEGER AS n_temp_spikes,
    len(s) >= 2 AND len(list_distinct(s)) = 1 AS stuck_psal
FROM screened
