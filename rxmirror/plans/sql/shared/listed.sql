listed AS (
    SELECT *,
        [lower(trim(p, ${white_space})) FOR p IN string_split(hoatchatchinh, ';')
            IF trim(p, ${white_space}) <> ''] AS ingredients,
        [trim(p, ${white_space}) FOR p IN string_split(hamluong, ';')
            IF trim(p, ${white_space}) <> ''] AS strengths
    FROM drug_registry
)
