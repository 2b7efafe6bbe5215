lambda t: CASE WHEN length(t) = 10 THEN t || 'T00:00:00+07:00'
    WHEN regexp_matches(t, 'T.*[Z+-]') THEN t ELSE t || '+07:00' END
