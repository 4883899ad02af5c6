WITH debuts AS (
    SELECT index_url, path, date_update, min(modified) AS modified
    FROM weekly_entries GROUP BY 1, 2, 3
),
judged AS (
    SELECT *, greatest((FROM checkpoint_now), (
        SELECT max(e.date_update) FROM weekly_entries e
        WHERE e.index_url = debuts.index_url AND e.modified < debuts.modified
    )) AS progress
    FROM debuts
)
SELECT *, date_update <= (FROM checkpoint_now) AS before_checkpoint
FROM judged
WHERE date_update <= progress
