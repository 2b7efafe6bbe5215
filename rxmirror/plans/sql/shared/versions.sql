versions AS (
    SELECT * FROM (FROM drug_staging UNION ALL BY NAME FROM drug_registry)
    WHERE lastmodificationtime IS NOT NULL
)
