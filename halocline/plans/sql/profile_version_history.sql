WITH versions AS (
    SELECT platform_number, cycle_number, date_update, count(*) AS n_copies,
        max(record_id) AS new_id
    FROM stored_profiles
    GROUP BY ALL
),
chain AS (
    SELECT *, (row_number() OVER by_date)::INTEGER AS version_no,
        lead(date_update) OVER by_date AS replaced_at, lag(new_id) OVER by_date AS old_id
    FROM versions
    WINDOW by_date AS (PARTITION BY platform_number, cycle_number ORDER BY date_update)
)
SELECT chain.platform_number, chain.cycle_number, chain.date_update, version_no, replaced_at,
    n_copies,
    CASE WHEN version_no > 1 THEN a.latitude <> b.latitude OR a.longitude <> b.longitude END
        AS position_changed,
    CASE WHEN version_no > 1 THEN len(list_filter(
        list_zip(a.pres, b.pres, a.temp, b.temp, a.psal, b.psal),
        lambda v: v[1] IS DISTINCT FROM v[2] OR v[3] IS DISTINCT FROM v[4]
            OR v[5] IS DISTINCT FROM v[6]
    ))::INTEGER END AS n_changed_levels
FROM chain
    LEFT JOIN stored_profiles a ON a.record_id = old_id
    JOIN stored_profiles b ON b.record_id = new_id
