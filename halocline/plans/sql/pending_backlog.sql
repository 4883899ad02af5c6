SELECT nullif(fields[7], '') AS institution, progress,
    count(*) AS n_entries,
    count(*) FILTER (date_update > progress) AS n_pending,
    count(DISTINCT path) FILTER (date_update > progress) AS n_pending_files,
    min(date_update) FILTER (date_update > progress) AS oldest_pending,
    max(date_update) AS latest_update
FROM (SELECT *, (FROM checkpoint_now) AS progress FROM global_entries)
GROUP BY 1, 2
