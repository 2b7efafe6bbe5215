WITH marked AS (
    SELECT staged_at::DATE AS staged_date, lastmodificationtime AS version,
        max(lastmodificationtime) OVER (PARTITION BY sodangky ORDER BY arrival_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM (SELECT DISTINCT ON (arrival_id) * FROM drug_staging)
)
SELECT staged_date, count(*) AS arrivals, count(*) - count(version) AS unversioned,
    count(version) FILTER (mark IS NULL) AS first_seen, count(*) FILTER (version > mark) AS newer,
    count(*) FILTER (version = mark) AS resent, count(*) FILTER (version < mark) AS older
FROM marked GROUP BY 1
