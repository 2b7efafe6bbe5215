WITH moved AS (
    SELECT run_id FROM portal_records WHERE id IS NOT NULL
    GROUP BY run_id, id HAVING count(DISTINCT skip_count) > 1
)
SELECT r.run_id, total_count, count(*) AS received,
    count(DISTINCT id) + count(*) - count(id) AS distinct_items,
    received - distinct_items AS repeated,
    (SELECT count(*) FROM moved WHERE moved.run_id = r.run_id) AS items_on_several_pages,
    total_count - distinct_items AS shortfall
FROM portal_records r LEFT JOIN crawl_runs USING (run_id) GROUP BY 1, 2
