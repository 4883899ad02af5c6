WITH listed AS (
    SELECT index_url, modified, path, max(date_update) AS new_update
    FROM weekly_entries GROUP BY ALL
),
turns AS (
    SELECT index_url, modified,
        lead(modified) OVER (PARTITION BY index_url ORDER BY modified) AS successor
    FROM weekly_indexes
),
listed_before AS (
    SELECT index_url, successor AS modified, path, new_update AS old_update
    FROM listed JOIN turns USING (index_url, modified)
    WHERE successor IS NOT NULL
)
SELECT index_url, modified, path,
    CASE WHEN old_update IS NULL THEN 'added' WHEN new_update IS NULL THEN 'removed'
        ELSE 'updated' END AS change,
    old_update, new_update
FROM listed FULL JOIN listed_before USING (index_url, modified, path)
WHERE old_update IS DISTINCT FROM new_update
