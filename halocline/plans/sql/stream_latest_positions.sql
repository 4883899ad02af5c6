SELECT platform_number, record_id, cycle_number, observed_at, latitude, longitude, date_update,
    count(*) OVER (PARTITION BY platform_number) AS n_records
FROM records
WHERE observed_at IS NOT NULL AND has_position
QUALIFY row_number() OVER (
    PARTITION BY platform_number ORDER BY juld DESC, date_update DESC, record_id DESC
) = 1
