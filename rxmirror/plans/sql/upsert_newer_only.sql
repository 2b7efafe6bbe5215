SELECT ${fields},
    CASE WHEN bool_and(arrival_id IS NOT NULL) OVER key THEN 'inserted'
        WHEN arrival_id IS NOT NULL THEN 'updated'
        WHEN count(*) OVER key > 1 THEN 'skipped' ELSE 'untouched' END AS action
FROM (FROM drug_staging UNION ALL BY NAME FROM drug_registry)
WINDOW key AS (PARTITION BY sodangky)
QUALIFY row_number() OVER (PARTITION BY sodangky
    ORDER BY lastmodificationtime DESC NULLS LAST, arrival_id DESC NULLS LAST) = 1
