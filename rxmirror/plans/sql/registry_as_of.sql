WITH ${versions}
SELECT as_of, ${fields}
FROM versions JOIN generate_series(TIMESTAMP '2025-06-01', TIMESTAMP '2025-06-22', INTERVAL 7 DAY)
    moments(as_of) ON lastmodificationtime <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, sodangky
    ORDER BY lastmodificationtime DESC, arrival_id DESC NULLS LAST) = 1
