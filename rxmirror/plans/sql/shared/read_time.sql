lambda t: CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
        || '(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?')
    THEN try_cast(regexp_extract(t, '^.{10}(T.{8}(\.\d{1,6})?)?') AS TIMESTAMP)
        - to_minutes(CASE WHEN regexp_matches(t, 'T.*[+-]')
            THEN 60 * try_cast(t[-6:-4] AS INTEGER) + try_cast(t[-6] || t[-2:] AS INTEGER)
            ELSE 0 END)
    END
