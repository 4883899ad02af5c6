SELECT poll_id, index_url, make_timestamp(epoch_us(p.polled_at)) AS polled_at, modified,
    lag(modified) OVER (PARTITION BY index_url ORDER BY p.polled_at, poll_id) AS previous_modified
FROM (SELECT DISTINCT * FROM index_polls WHERE modified IS NOT NULL) p
QUALIFY modified IS DISTINCT FROM previous_modified
