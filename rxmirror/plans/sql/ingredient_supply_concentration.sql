WITH ${listed},
shares AS (
    SELECT ingredient, congtysanxuatid, count(*) AS n,
        n / sum(n) OVER (PARTITION BY ingredient) AS share
    FROM (SELECT *, unnest(list_distinct(ingredients)) AS ingredient FROM listed)
    WHERE congtysanxuatid IS NOT NULL AND NOT ${withdrawn}
        AND coalesce(ngayhethansodangky, 'infinity') > TIMESTAMP '2025-07-01'
    GROUP BY 1, 2
)
SELECT ingredient, sum(n)::BIGINT AS registrations, count(*) AS manufacturers,
    first(congtysanxuatid ORDER BY n DESC, congtysanxuatid) AS top_manufacturer_id,
    max(share) AS top_share, sum(n * n) / (sum(n) * sum(n)) AS concentration
FROM shares GROUP BY 1
