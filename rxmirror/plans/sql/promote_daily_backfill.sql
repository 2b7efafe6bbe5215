WITH daily AS (
    SELECT sodangky, staged_at::DATE AS promote_date, lastmodificationtime AS version,
        count(*) OVER (PARTITION BY sodangky, promote_date) AS n
    FROM drug_staging
    QUALIFY row_number() OVER (PARTITION BY sodangky, promote_date
        ORDER BY lastmodificationtime DESC NULLS FIRST, arrival_id DESC) = 1
),
steps AS (
    SELECT d.*, row_number() OVER dates = 1 AND r.sodangky IS NULL AS is_new,
        lag(version, 1, r.lastmodificationtime) OVER dates AS replaced
    FROM daily d LEFT JOIN drug_registry r ON d.sodangky = r.sodangky
    WINDOW dates AS (PARTITION BY d.sodangky ORDER BY promote_date)
),
days AS (
    SELECT promote_date, sum(n)::BIGINT AS staged_rows, count(*) FILTER (is_new) AS inserted,
        count(*) FILTER (NOT is_new) AS updated, count(*) FILTER (version < replaced) AS regressed
    FROM steps GROUP BY 1
)
SELECT *, ((SELECT count(*) FROM drug_registry)
    + sum(inserted) OVER (ORDER BY promote_date))::BIGINT AS main_rows
FROM days
