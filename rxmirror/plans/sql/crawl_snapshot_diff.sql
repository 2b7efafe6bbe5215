WITH ${last_listings},
pairs AS (
    SELECT job_name, run_id,
        lag(run_id) OVER (PARTITION BY job_name ORDER BY run_id) AS previous_run_id
    FROM crawl_runs WHERE run_id IN (SELECT run_id FROM portal_records)
    QUALIFY previous_run_id IS NOT NULL
),
later AS (
    SELECT p.*, sodangky, version, content FROM pairs p JOIN last_listings l ON l.run_id = p.run_id
),
earlier AS (
    SELECT p.*, sodangky, version, content
    FROM pairs p JOIN last_listings l ON l.run_id = p.previous_run_id
)
SELECT job_name, run_id, previous_run_id, sodangky,
    CASE WHEN e.content IS NULL THEN 'added' WHEN l.content IS NULL THEN 'removed'
        WHEN e.version IS DISTINCT FROM l.version THEN 'modified'
        WHEN e.content IS DISTINCT FROM l.content THEN 'silent' END AS change
FROM later l FULL JOIN earlier e USING (job_name, run_id, previous_run_id, sodangky)
WHERE change IS NOT NULL
