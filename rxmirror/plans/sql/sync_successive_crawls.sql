WITH ${archive},
crawls AS (
    SELECT run_id, (row_number() OVER job)::INTEGER AS sync_no, lag(started_at) OVER job AS cursor_time
    FROM crawl_runs SEMI JOIN portal_records USING (run_id)
    WINDOW job AS (PARTITION BY job_name ORDER BY run_id)
),
typed AS (
    SELECT ${typed_columns}
    FROM (
        SELECT *, list_transform([${numbers}], ${read_number}) AS n,
            list_transform(list_transform([${times}], ${portal_zone}), ${read_time}) AS t
        FROM archive)
)
SELECT ${fields}, record_id, sync_no
FROM typed JOIN crawls USING (run_id)
WHERE sodangky IS NOT NULL AND lastmodificationtime IS NOT NULL
    AND (cursor_time IS NULL OR lastmodificationtime > cursor_time - INTERVAL 24 HOUR)
QUALIFY row_number() OVER (PARTITION BY sodangky
    ORDER BY sync_no DESC, lastmodificationtime DESC, record_id DESC) = 1
