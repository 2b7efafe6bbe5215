${archive},
last_listings AS (
    SELECT run_id, sodangky, lastmodificationtime AS version, [${content}] AS content
    FROM archive WHERE sodangky IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, sodangky ORDER BY record_id DESC) = 1
)
