WITH ${crawl},
ends AS (
    SELECT job_name, max(fetched_at) AS ended_at
    FROM (SELECT DISTINCT job_name, run_id FROM complete_pages) JOIN portal_pages USING (run_id)
    GROUP BY ALL
)
SELECT job_name, coalesce(ended_at, c.last_crawl_time) AS last_crawl_time,
    c.last_crawl_time AS previous_crawl_time, ended_at IS NOT NULL AS advanced
FROM crawl_cursors c FULL JOIN ends USING (job_name)
