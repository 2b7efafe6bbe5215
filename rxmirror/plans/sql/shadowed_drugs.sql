WITH ${promoted},
latest AS (
    SELECT * FROM (FROM drug_staging UNION ALL BY NAME FROM drug_registry) WHERE idthuoc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idthuoc ORDER BY lastmodificationtime DESC NULLS LAST,
        arrival_id DESC NULLS LAST, sodangky DESC) = 1
)
SELECT l.idthuoc, sodangky, l.tenthuoc, l.lastmodificationtime, p.idthuoc AS kept_instead
FROM latest l JOIN promoted p USING (sodangky)
WHERE p.idthuoc IS NOT NULL AND NOT EXISTS (SELECT 1 FROM promoted s WHERE s.idthuoc = l.idthuoc)
