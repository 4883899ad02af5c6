SELECT path, date_update, max(date_update) OVER () AS cutoff
FROM (
    SELECT * FROM global_entries
    WHERE date_update > (FROM checkpoint_now)
    QUALIFY rank() OVER (ORDER BY date_update) <= 1001
)
