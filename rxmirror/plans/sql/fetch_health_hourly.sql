WITH ${fetches}
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
    count(*) FILTER (items IS NULL) AS failed,
    count(*) FILTER (items IS NULL AND http_status = 200) AS failed_with_200,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (attempt > 1) AS retries,
    failed / count(*) AS failure_rate,
    list_sort(list(elapsed_ms))[(95 * count(elapsed_ms) + 99) // 100] AS p95_elapsed_ms
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, skip_count ORDER BY fetch_id) AS attempt
    FROM fetches
)
GROUP BY 1
