WITH jobs AS (SELECT job_name FROM crawl_runs UNION SELECT job_name FROM crawl_cursors),
records AS (
    SELECT job_name, string_agg(if(ended_at IS NULL, 'x', '.'), '' ORDER BY run_id) AS marks
    FROM crawl_runs WHERE started_at < TIMESTAMP '2025-06-30' GROUP BY 1
),
streaks AS (
    SELECT job_name, length(coalesce(marks, '')) AS runs,
        [length(streak) FOR streak IN string_split(coalesce(marks, ''), '.')] AS lengths
    FROM jobs LEFT JOIN records USING (job_name)
)
SELECT job_name, runs, list_sum(lengths)::BIGINT AS failed_runs,
    list_max(lengths) AS longest_streak, lengths[-1] AS current_streak, last_crawl_time,
    CASE WHEN current_streak >= 2 THEN 'failing' WHEN last_crawl_time IS NULL THEN 'no_cursor'
        WHEN last_crawl_time < TIMESTAMP '2025-06-23' THEN 'stale' ELSE 'ok' END AS alert
FROM streaks LEFT JOIN crawl_cursors USING (job_name)
