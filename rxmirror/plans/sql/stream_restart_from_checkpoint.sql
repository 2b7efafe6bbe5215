WITH ${topic_records}
SELECT message_id, pos, ${fields} FROM topic_records WHERE sodangky IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id, sodangky
    ORDER BY lastmodificationtime DESC NULLS FIRST, pos DESC) = 1
