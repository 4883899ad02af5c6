SELECT date_update,
    date_update[1:4]::INTEGER AS year,
    date_update[5:6]::INTEGER AS month,
    date_update[7:8]::INTEGER AS day,
    date_update[9:10]::INTEGER AS hour,
    date_update[11:12]::INTEGER AS minute,
    date_update[13:14]::INTEGER AS second,
    updated_at IS NOT NULL AS is_real,
    count(*) AS n_entries,
    (date_update > progress)::INTEGER - (date_update < progress)::INTEGER AS versus_checkpoint
FROM (SELECT *, (FROM checkpoint_now) AS progress FROM global_entries)
GROUP BY date_update, updated_at, progress
