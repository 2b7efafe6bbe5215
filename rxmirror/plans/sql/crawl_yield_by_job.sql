WITH ${last_listings},
pairs AS (
    SELECT job_name, run_id, lag(run_id) OVER job AS earlier_run,
        epoch_us(ended_at) - epoch_us(lag(ended_at) OVER job) AS microseconds,
        CASE WHEN total_count >= 0 THEN (total_count + 199) // 100 END AS pages
    FROM crawl_runs WHERE ended_at IS NOT NULL AND run_id IN (SELECT run_id FROM portal_records)
    WINDOW job AS (PARTITION BY job_name ORDER BY run_id)
    QUALIFY earlier_run IS NOT NULL
),
keys AS (
    SELECT p.run_id, count(*) = 1 OR count(DISTINCT (version, content)) > 1 AS differs
    FROM (SELECT run_id, unnest([run_id, earlier_run]) AS side FROM pairs) p
    JOIN last_listings l ON l.run_id = side GROUP BY p.run_id, sodangky
)
SELECT job_name, count(*) AS compared_runs, sum(n)::BIGINT AS changes,
    sum(microseconds) / 1e6 / 86400 AS days, sum(pages)::BIGINT AS requests,
    CASE WHEN days > 0 THEN changes / days END AS changes_per_day,
    changes / requests AS changes_per_request
FROM pairs JOIN (SELECT run_id, count(*) FILTER (differs) AS n FROM keys GROUP BY 1) USING (run_id)
GROUP BY 1
