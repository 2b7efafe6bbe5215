WITH ${crawl},
source AS (
    SELECT sodangky, lastmodificationtime AS source_version, row(${fields}) AS listed
    FROM item_records WHERE sodangky IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sodangky ORDER BY fetch_id DESC, pos DESC) = 1
),
main AS (
    SELECT sodangky, lastmodificationtime AS stored_version, row(${fields}) AS held
    FROM drug_registry
)
SELECT sodangky, source_version, stored_version,
    CASE WHEN held IS NULL THEN 'missing' WHEN listed IS NULL THEN 'unlisted'
        WHEN listed IS NOT DISTINCT FROM held THEN 'equal'
        WHEN stored_version < source_version THEN 'behind'
        WHEN stored_version > source_version THEN 'ahead' ELSE 'differs' END AS state
FROM source FULL JOIN main USING (sodangky)
