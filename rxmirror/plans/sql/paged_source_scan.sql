WITH ${crawl}
SELECT run_id, skip_count,
    CASE WHEN p.fetch_id IS NOT NULL THEN 'ok' WHEN count(f.fetch_id) > 0 THEN 'failed'
        ELSE 'missing' END AS status,
    count(f.fetch_id) FILTER (p.fetch_id IS NULL OR f.fetch_id <= p.fetch_id) AS attempts,
    p.fetch_id,
    max(len(f.items)) FILTER (f.fetch_id = p.fetch_id)::INTEGER AS item_count
FROM pages p LEFT JOIN fetches f USING (run_id, skip_count)
WHERE run_id IN (SELECT run_id FROM portal_pages)
GROUP BY run_id, skip_count, p.fetch_id
