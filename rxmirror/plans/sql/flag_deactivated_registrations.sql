WITH ${crawl},
sightings AS (
    SELECT sodangky, run_id, 'listed' AS state
    FROM item_texts SEMI JOIN complete_pages USING (fetch_id)
    UNION ALL
    SELECT sodangky, run_id,
        CASE WHEN job_name IN (SELECT job_name FROM complete_pages) THEN 'deactivated' END
    FROM portal_records LEFT JOIN crawl_runs USING (run_id)
)
SELECT sodangky, coalesce(max(state), 'unknown') AS source_state, max(run_id) AS last_listed_run_id
FROM drug_registry LEFT JOIN sightings USING (sodangky) GROUP BY 1
