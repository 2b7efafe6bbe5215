WITH brands AS (
    SELECT brand, length(brand) AS size, count(*) AS n
    FROM (SELECT lower(regexp_extract(tenthuoc, '[^ \t\r\n]+')) AS brand FROM drug_registry)
    WHERE size >= 5 GROUP BY 1
),
-- One edit leaves either the first two or the last two letters of five as they were.
candidates(a, b) AS (
    SELECT x, y FROM brands x JOIN brands y ON x.brand[:2] = y.brand[:2]
    UNION
    SELECT x, y FROM brands x JOIN brands y ON x.brand[-2:] = y.brand[-2:]
)
SELECT a.brand AS brand_a, b.brand AS brand_b, a.n AS registrations_a, b.n AS registrations_b
FROM candidates
WHERE a.brand < b.brand AND abs(a.size - b.size) <= 1 AND list_bool_or([
    left(a.brand, i) = left(b.brand, i)
        AND substr(a.brand, i + 1 + (a.size >= b.size)::INTEGER)
            = substr(b.brand, i + 1 + (b.size >= a.size)::INTEGER)
    FOR i IN range(greatest(a.size, b.size))
])
