WITH classed AS (
    SELECT nullif(lower(trim(nuocsanxuat, ${white_space})), '') AS country, phanloaithuocenum,
        congtysanxuatid,
        CASE WHEN ${withdrawn} THEN 'withdrawn' WHEN ngayhethansodangky IS NULL THEN 'undated'
            WHEN ngayhethansodangky <= TIMESTAMP '2025-07-01' THEN 'expired'
            ELSE 'valid' END AS status
    FROM drug_registry
)
SELECT (2 - grouping(country) - grouping(phanloaithuocenum))::INTEGER AS level, country,
    phanloaithuocenum, count(*) AS registrations,
    count(*) FILTER (status = 'withdrawn') AS withdrawn,
    count(*) FILTER (status = 'undated') AS undated,
    count(*) FILTER (status = 'expired') AS expired,
    count(*) FILTER (status = 'valid') AS valid,
    count(DISTINCT congtysanxuatid) AS manufacturers
FROM classed GROUP BY ROLLUP (country, phanloaithuocenum)
