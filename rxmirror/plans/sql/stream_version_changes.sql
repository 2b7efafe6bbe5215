WITH ${topic_records},
newer AS (
    SELECT * FROM topic_records WHERE sodangky IS NOT NULL AND lastmodificationtime IS NOT NULL
    QUALIFY lastmodificationtime > coalesce(max(lastmodificationtime) OVER (
        PARTITION BY sodangky ORDER BY message_id, pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-infinity')
)
SELECT sodangky, row_number() OVER key AS event_no, message_id, pos, lastmodificationtime,
    lag(lastmodificationtime) OVER key AS previous_version,
    event_no > 1 AND ngayhethansodangky IS DISTINCT FROM lag(ngayhethansodangky) OVER key
        AS expiry_changed
FROM newer WINDOW key AS (PARTITION BY sodangky ORDER BY message_id, pos)
