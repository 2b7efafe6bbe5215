WITH conflicts AS (
    SELECT sodangky, lastmodificationtime, count(DISTINCT row(${content})) AS variants,
        count(DISTINCT arrival_id) AS deliveries, max(arrival_id) AS last_arrival_id
    FROM drug_staging WHERE lastmodificationtime IS NOT NULL GROUP BY 1, 2 HAVING variants > 1
),
cells AS (
    FROM (
        SELECT sodangky, lastmodificationtime,
            COLUMNS(* EXCLUDE (sodangky, lastmodificationtime))::VARCHAR
        FROM drug_staging
    ) UNPIVOT INCLUDE NULLS (value FOR field IN (${content}))
),
differing AS (
    SELECT sodangky, lastmodificationtime, field FROM cells
    GROUP BY ALL HAVING count(DISTINCT [value]) > 1
)
SELECT c.*, list(field ORDER BY field) AS differing_fields
FROM conflicts c JOIN differing USING (sodangky, lastmodificationtime) GROUP BY ALL
