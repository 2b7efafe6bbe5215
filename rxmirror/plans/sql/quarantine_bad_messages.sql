WITH ${topic_records}
SELECT message_id, -1 AS pos,
    CASE WHEN octet_length(payload) > 0 THEN 'unreadable' ELSE 'empty' END AS reason
FROM messages WHERE records IS NULL
UNION ALL
SELECT message_id, pos,
    CASE WHEN is_null THEN 'null_record' WHEN sodangky IS NULL THEN 'null_key'
        WHEN list_count(n) < list_count([${numbers}]) THEN 'bad_number'
        WHEN list_count(t) < list_count([${times}]) THEN 'bad_time' END AS reason
FROM (SELECT *, ${readings} FROM topic_texts) WHERE reason IS NOT NULL
