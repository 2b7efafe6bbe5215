WITH ${versions},
owners AS (
    SELECT * FROM versions WHERE idthuoc IS NOT NULL AND congtydangkyid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sodangky, idthuoc, lastmodificationtime
        ORDER BY arrival_id DESC NULLS LAST) = 1
),
moves AS (
    SELECT *, congtydangkyid AS to_company_id, lag(congtydangkyid) OVER (
        PARTITION BY sodangky, idthuoc ORDER BY lastmodificationtime) AS from_company_id
    FROM owners QUALIFY from_company_id <> to_company_id
)
SELECT from_company_id, to_company_id, count(*) AS transfers,
    count(DISTINCT (sodangky, idthuoc)) AS drugs,
    min(lastmodificationtime) AS first_at, max(lastmodificationtime) AS last_at
FROM moves GROUP BY 1, 2
