WITH ${crawl}
SELECT job_name, run_id, skip_count,
    (row_number() OVER (PARTITION BY fetch_id ORDER BY t.pos) - 1)::INTEGER AS pos, ${fields}
FROM item_texts t JOIN (SELECT job_name, fetch_id, pos FROM extracted) USING (fetch_id, pos)
