WITH makers AS (
    SELECT lower(trim(nuocsanxuat, ${white_space})) AS country, congtysanxuatid,
        count(*) AS registrations,
        count(*) FILTER (congtydangkyid <> congtysanxuatid) AS made_for_others
    FROM drug_registry WHERE country <> '' AND congtysanxuatid IS NOT NULL GROUP BY 1, 2
)
SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY registrations DESC, congtysanxuatid)::INTEGER
        AS place,
    congtysanxuatid, registrations,
    registrations / sum(registrations) OVER (PARTITION BY country) AS share, made_for_others
FROM makers QUALIFY place <= 10
