WITH ${listed},
products AS (
    SELECT sodangky, congtysanxuatid AS maker, ngayhethansodangky AS expiry,
        ${withdrawn} AS withdrawn, lower(trim(dangbaoche, ${white_space})) AS form,
        list_sort(list_distinct(ingredients)) AS ingredients
    FROM listed
)
SELECT w.sodangky, count(s.sodangky) AS substitutes,
    first(s.sodangky ORDER BY s.expiry DESC, s.sodangky) AS best_substitute
FROM products w LEFT JOIN products s
    ON s.form = w.form AND s.form <> '' AND s.ingredients = w.ingredients
    AND len(s.ingredients) > 0 AND NOT s.withdrawn AND s.expiry > TIMESTAMP '2025-07-01'
    AND s.maker IS NOT NULL AND s.maker IS DISTINCT FROM w.maker
WHERE w.withdrawn GROUP BY 1
