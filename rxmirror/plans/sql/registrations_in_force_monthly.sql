WITH terms AS (
    SELECT congtysanxuatid, ngaycapsodangky AS since,
        coalesce(ngayhethansodangky, 'infinity') AS until
    FROM drug_registry WHERE until > since
)
SELECT start::DATE AS month_start,
    count(*) FILTER (date_trunc('month', since) = start) AS issued,
    count(*) FILTER (date_trunc('month', until) = start) AS expired,
    count(*) FILTER (since <= start AND start < until) AS in_force,
    count(DISTINCT congtysanxuatid) FILTER (since <= start AND start < until)
        AS manufacturers_in_force
FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) months(start)
LEFT JOIN terms ON true GROUP BY start
