WITH ${promoted}
SELECT congtysanxuatid, phanloaithuocenum,
    count(*) FILTER (NOT later) AS registrations_before,
    count(*) FILTER (later) AS registrations_after,
    count(*) FILTER (NOT later AND ${withdrawn}) AS withdrawn_before,
    count(*) FILTER (later AND ${withdrawn}) AS withdrawn_after
FROM (
    SELECT *, false AS later FROM drug_registry
    UNION ALL BY NAME
    SELECT *, true AS later FROM promoted
)
GROUP BY 1, 2
