SELECT *,
    CASE WHEN global_update IS NULL THEN 'inserted' WHEN date_update > global_update THEN 'updated'
        ELSE 'kept' END AS action
FROM (
    SELECT path, max(e.date_update) AS date_update,
        max(e.date_update) FILTER (modified IS NULL) AS global_update
    FROM entries e
    GROUP BY path
)
