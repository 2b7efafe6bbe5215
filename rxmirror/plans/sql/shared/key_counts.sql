coalesce(sum(n), 0)::BIGINT AS row_count,
count(key) AS distinct_keys,
coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
count(key) FILTER (n > 1) AS repeated_keys
