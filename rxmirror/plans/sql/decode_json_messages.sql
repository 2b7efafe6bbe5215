WITH ${topic_records}
SELECT message_id, pos, ${fields} FROM topic_records
