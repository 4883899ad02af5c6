SELECT DISTINCT path, date_update, arrived_at,
    CASE WHEN arrived_at IS NULL THEN 'missing'
        WHEN arrived_at < updated_at - INTERVAL 1 HOUR THEN 'older_copy'
        WHEN arrived_at > updated_at + INTERVAL 24 HOUR THEN 'late'
        ELSE 'on_time' END AS state
FROM weekly_entries LEFT JOIN (
    SELECT path, make_timestamp(epoch_us(arrived_at)) AS arrived_at
    FROM archive_files WHERE content IS NOT NULL
) USING (path)
WHERE updated_at IS NOT NULL
