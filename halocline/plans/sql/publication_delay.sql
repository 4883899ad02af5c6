WITH delays AS (
    SELECT nullif(fields[7], '') AS institution, file_name[1] = 'D' AS reviewed,
        date_diff('second', measured_at, updated_at) AS delay
    FROM global_entries
    WHERE measured_at IS NOT NULL AND updated_at IS NOT NULL
),
gathered AS (
    SELECT institution, reviewed,
        count(*) FILTER (delay < 0) AS n_negative,
        count(*) FILTER (delay >= 0) AS n_delays,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS ascending
    FROM delays
    GROUP BY ALL
)
SELECT institution, reviewed, n_negative, n_delays,
    ascending[(n_delays + 1) // 2] AS median_seconds,
    ascending[(9 * n_delays + 9) // 10] AS p90_seconds,
    ascending[-1] AS max_seconds
FROM gathered
