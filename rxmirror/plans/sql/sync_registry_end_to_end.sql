WITH ${crawl}, ${topic_records},
arrivals AS (
    SELECT 'portal' AS origin, [3, run_id, skip_count, pos] AS arrival, ${fields} FROM extracted
    UNION ALL
    SELECT 'topic', [2, message_id, pos], ${fields} FROM topic_records
    UNION ALL
    SELECT 'staging', [1, arrival_id], ${fields} FROM drug_staging
),
winners AS (
    SELECT * FROM arrivals WHERE sodangky IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sodangky ORDER BY lastmodificationtime DESC NULLS FIRST, arrival DESC) = 1
)
SELECT ${fields}, origin FROM winners
UNION ALL
SELECT ${fields}, 'registry' FROM drug_registry ANTI JOIN winners USING (sodangky)
