WITH ${topic_records}
SELECT DISTINCT ${fields} FROM topic_records WHERE sodangky IS NOT NULL
