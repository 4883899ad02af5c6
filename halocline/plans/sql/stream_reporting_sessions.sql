WITH reports AS (
    SELECT *, observed_at > lag(observed_at) OVER by_time + INTERVAL 2592000 SECOND AS resumes
    FROM records
    WHERE observed_at IS NOT NULL
    WINDOW by_time AS (PARTITION BY platform_number ORDER BY observed_at)
),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY platform_number ORDER BY observed_at)
        AS period
    FROM reports
)
SELECT platform_number, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
    count(*) AS n_records,
    min(nullif(cycle_number, 99999)) AS first_cycle, max(nullif(cycle_number, 99999)) AS last_cycle
FROM numbered
GROUP BY platform_number, period
