WITH ${last_listings},
pairs AS (
    SELECT run_id, lag(run_id) OVER job AS earlier_run, lag(ended_at) OVER job AS earlier_end
    FROM crawl_runs WHERE ended_at IS NOT NULL AND run_id IN (SELECT run_id FROM portal_records)
    WINDOW job AS (PARTITION BY job_name ORDER BY run_id)
    QUALIFY earlier_run IS NOT NULL
),
listed AS (
    SELECT e.content IS DISTINCT FROM l.content OR e.version IS DISTINCT FROM l.version AS differs,
        list_transform([l.version], ${read_time})[1] AS modified_at, earlier_end
    FROM pairs p JOIN last_listings l ON l.run_id = p.run_id
    LEFT JOIN last_listings e ON e.run_id = earlier_run AND e.sodangky = l.sodangky
),
trials AS (
    SELECT *, coalesce(modified_at > earlier_end - to_hours(lookback_hours), false) AS goes
    FROM (VALUES (0), (6), (24), (72), (168)) choices(lookback_hours) LEFT JOIN listed ON true
)
SELECT lookback_hours, count(*) FILTER (differs) AS changed, count(*) FILTER (goes) AS sent,
    count(*) FILTER (differs AND NOT goes) AS missed,
    count(*) FILTER (goes AND NOT differs) AS needless
FROM trials GROUP BY 1
