lambda t: CASE WHEN regexp_full_match(t, '[ \t\r\n]*[+-]?[0-9]+(\.[0-9]+)?[ \t\r\n]*')
    THEN try_cast(regexp_extract(t, '[+-]?[0-9]+') AS INTEGER) END
