WITH RECURSIVE links AS (
    SELECT r.sodangky, p.sodangky AS parent
    FROM drug_registry r LEFT JOIN drug_registry p ON p.sodangky = nullif(r.sodangkycu, '')
),
descent AS (
    SELECT sodangky, sodangky AS root_number, 0::BIGINT AS depth FROM links WHERE parent IS NULL
    UNION ALL
    SELECT l.sodangky, root_number, depth + 1 FROM links l JOIN descent d ON l.parent = d.sodangky
),
families AS (
    SELECT root_number, count(*) AS family_size,
        first(sodangky ORDER BY depth DESC, sodangky DESC) AS latest_number
    FROM descent GROUP BY 1
)
SELECT sodangky, root_number, depth, family_size, latest_number, depth IS NULL AS looped
FROM links LEFT JOIN descent USING (sodangky) LEFT JOIN families USING (root_number)
