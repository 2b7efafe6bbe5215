WITH ${crawl}
SELECT ${fields} FROM item_records SEMI JOIN complete_pages USING (fetch_id)
WHERE sodangky IS NOT NULL AND lastmodificationtime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sodangky
    ORDER BY lastmodificationtime DESC, run_id DESC, skip_count DESC, pos DESC) = 1
