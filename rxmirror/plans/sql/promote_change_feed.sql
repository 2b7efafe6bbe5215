WITH ${promoted},
sides AS (
    SELECT 'new' AS side, ${fields} FROM winners UNION ALL SELECT 'old', ${fields} FROM drug_registry
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sides)
    UNPIVOT INCLUDE NULLS (value FOR field IN (${content}, lastmodificationtime))
),
differences AS (
    SELECT sodangky, list(field ORDER BY field) AS changed,
        list(field ORDER BY field) FILTER (n.value IS NULL) AS nulled
    FROM cells n JOIN cells o USING (sodangky, field)
    WHERE n.side = 'new' AND o.side = 'old' AND n.value IS DISTINCT FROM o.value
    GROUP BY 1
)
SELECT sodangky,
    CASE WHEN r.sodangky IS NULL THEN 'insert' WHEN changed IS NULL THEN 'same'
        ELSE 'update' END AS change,
    coalesce(changed, []) AS changed_fields, coalesce(nulled, []) AS nulled_fields,
    r.lastmodificationtime AS old_version, w.lastmodificationtime AS new_version,
    coalesce(new_version < old_version, false) AS stale
FROM winners w LEFT JOIN drug_registry r USING (sodangky) LEFT JOIN differences USING (sodangky)
