WITH listed AS (
    SELECT regexp_extract(file_name, '[0-9]+') AS platform_number,
        regexp_extract(file_name, '_([0-9]+)', 1)::INTEGER AS cycle_number,
        max(date_update) AS listed_update
    FROM global_entries
    WHERE regexp_full_match(file_name, '[RD][0-9]+_[0-9]{1,9}D?\.nc')
    GROUP BY 1, 2
),
held AS (
    SELECT platform_number, cycle_number, max(date_update) AS stored_update
    FROM stored_profiles GROUP BY ALL
)
SELECT platform_number, cycle_number, listed_update, stored_update,
    CASE WHEN stored_update IS NULL THEN 'not_loaded' WHEN listed_update IS NULL THEN 'unlisted'
        WHEN stored_update < listed_update THEN 'stale'
        WHEN stored_update = listed_update THEN 'current'
        ELSE 'ahead' END AS state
FROM listed FULL JOIN held USING (platform_number, cycle_number)
