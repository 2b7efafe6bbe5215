WITH cursors AS (
    SELECT run_id, max(ended_at) OVER (PARTITION BY job_name ORDER BY run_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_time
    FROM crawl_runs
)
SELECT record_id, run_id, sodangky,
    list_transform([lastmodificationtime], ${read_time})[1] AS modified_at, cursor_time
FROM portal_records LEFT JOIN cursors USING (run_id)
WHERE modified_at > coalesce(cursor_time - INTERVAL 24 HOUR, '-infinity')
