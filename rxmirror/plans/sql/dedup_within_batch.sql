WITH ${topic_records}
SELECT date_trunc('hour', sent_at) AS batch_start, message_id, pos,
    count(*) OVER (PARTITION BY batch_start, sodangky) AS copies, ${fields}
FROM topic_records WHERE sodangky IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_start, sodangky
    ORDER BY lastmodificationtime DESC NULLS FIRST, message_id DESC, pos DESC) = 1
