WITH RECURSIVE named AS (
    SELECT DISTINCT company_id,
        regexp_replace(replace(lower(strip_accents(name)), 'đ', 'd'), '[^a-z0-9]', '', 'g') AS name
    FROM (
        SELECT unnest([congtydangkyid, congtysanxuatid]) AS company_id,
            unnest([tencongtydangky, tencongtysanxuat]) AS name
        FROM (FROM drug_staging UNION ALL BY NAME FROM drug_registry)
    )
    WHERE company_id IS NOT NULL
),
links AS (
    SELECT DISTINCT x.company_id AS a, y.company_id AS b
    FROM named x JOIN named y USING (name) WHERE name <> ''
),
reach AS (
    SELECT company_id, company_id AS other FROM named
    UNION
    SELECT company_id, b FROM reach JOIN links ON a = other
)
SELECT company_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1
