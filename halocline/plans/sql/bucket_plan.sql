WITH RECURSIVE
dates AS (
    SELECT date_update, (sum(count(*)) OVER (ORDER BY date_update))::BIGINT AS so_far
    FROM global_entries
    WHERE date_update > '00000000000000'
    GROUP BY date_update
),
steps(bucket, progress, cutoff, so_far) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, '00000000000000', 0::BIGINT
    UNION ALL
    SELECT bucket + 1, cutoff, min(date_update), min(dates.so_far)
    FROM steps JOIN dates ON dates.so_far > steps.so_far
    WHERE dates.so_far >= least(steps.so_far + 1001, (SELECT max(so_far) FROM dates))
    GROUP BY bucket, cutoff
)
SELECT bucket, progress, min(date_update) AS first_update, cutoff,
    count(*) AS n_entries, count(DISTINCT path) AS n_files
FROM steps JOIN global_entries ON date_update > progress AND date_update <= cutoff
GROUP BY ALL
