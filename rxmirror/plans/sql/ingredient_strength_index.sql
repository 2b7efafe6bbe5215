WITH ${listed},
pieces AS (
    SELECT sodangky, (generate_subscripts(ingredients, 1) - 1)::INTEGER AS pos,
        unnest(ingredients) AS ingredient,
        unnest(CASE WHEN len(strengths) = len(ingredients) THEN strengths END) AS strength
    FROM listed
)
SELECT * EXCLUDE (mass), try_cast(replace(mass.amount, ',', '.') AS DOUBLE)
    * CASE lower(mass.unit) WHEN 'mg' THEN 1 WHEN 'g' THEN 1000 WHEN 'mcg' THEN 0.001 END
    AS strength_mg
FROM (
    SELECT *, regexp_extract(strength, '^(\d+(?:[.,]\d+)?) *(\w+)\z', ['amount', 'unit']) AS mass
    FROM pieces
)
