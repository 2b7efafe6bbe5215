WITH staged AS (
    SELECT *, max(staged_at) OVER (PARTITION BY batch_id) < TIMESTAMP '2025-06-15' AS early
    FROM drug_staging
),
winners AS (
    SELECT * FROM staged WHERE early
    QUALIFY row_number() OVER (
        PARTITION BY sodangky ORDER BY lastmodificationtime DESC NULLS FIRST, arrival_id DESC) = 1
)
SELECT 'staging' AS table_name, arrival_id, ${fields} FROM staged WHERE NOT early
UNION ALL
SELECT 'main', NULL, ${fields} FROM winners
UNION ALL
SELECT 'main', NULL, ${fields} FROM drug_registry ANTI JOIN winners USING (sodangky)
