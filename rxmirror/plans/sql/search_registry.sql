WITH worded AS (
    SELECT *, regexp_extract_all(
        replace(lower(strip_accents(concat_ws(' ', tenthuoc, hoatchatchinh, dangbaoche))), 'đ', 'd'),
        '[a-z0-9]+') AS words
    FROM drug_registry
)
SELECT search_text,
    row_number() OVER (PARTITION BY search_text
        ORDER BY lastmodificationtime DESC NULLS LAST, sodangky)::INTEGER AS place,
    sodangky, tenthuoc, count(*) OVER (PARTITION BY search_text) AS total_matches
FROM (VALUES ('vien nang mem'), ('hoan cung'), ('dung dich tiem natri'), ('siro forte'))
    searches(search_text)
JOIN worded ON list_has_all(words, string_split(search_text, ' '))
QUALIFY place <= 20
