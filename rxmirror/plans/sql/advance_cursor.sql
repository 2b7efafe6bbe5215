SELECT job_name, coalesce(ended_at, last_crawl_time) AS last_crawl_time
FROM crawl_cursors FULL JOIN (
    SELECT job_name, max(ended_at) AS ended_at FROM crawl_runs WHERE ended_at IS NOT NULL GROUP BY 1
) USING (job_name)
