winners AS (
    SELECT * FROM drug_staging
    QUALIFY row_number() OVER (
        PARTITION BY sodangky ORDER BY lastmodificationtime DESC NULLS FIRST, arrival_id DESC) = 1
),
promoted AS (
    SELECT ${fields} FROM winners
    UNION ALL
    SELECT ${fields} FROM drug_registry ANTI JOIN winners USING (sodangky)
)
