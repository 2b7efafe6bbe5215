WITH both_tables AS (
    SELECT 'drug_registry' AS table_name, 1 AS weight, ${fields} FROM drug_registry
    UNION ALL BY NAME SELECT 'drug_staging' AS table_name, 1 AS weight, ${fields} FROM drug_staging
    UNION ALL BY NAME SELECT unnest(['drug_registry', 'drug_staging']) AS table_name, 0 AS weight
),
cells AS (
    FROM (
        SELECT table_name, weight, {
            text: COLUMNS(* EXCLUDE (table_name, weight))::VARCHAR,
            is_text: typeof(COLUMNS(* EXCLUDE (table_name, weight))) = 'VARCHAR'
        }
        FROM both_tables
    ) UNPIVOT (cell FOR column_name IN (${fields}))
)
SELECT table_name, column_name, sum(weight)::BIGINT AS row_count,
    row_count - count(cell.text) AS null_count,
    count(DISTINCT cell.text) AS distinct_values,
    CASE WHEN bool_or(cell.is_text) THEN count(*) FILTER (cell.text = '') END AS empty_count,
    max(length(cell.text)) FILTER (cell.is_text)::INTEGER AS max_length
FROM cells GROUP BY 1, 2
