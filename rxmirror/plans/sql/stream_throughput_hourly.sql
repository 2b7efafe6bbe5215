WITH ${messages}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS messages,
    count(*) FILTER (m.records IS NULL) AS unreadable,
    count(*) FILTER (len(m.records) = 0) AS empty_arrays,
    coalesce(sum(len(m.records)), 0)::BIGINT AS records,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM messages m GROUP BY 1
