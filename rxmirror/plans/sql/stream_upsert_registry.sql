WITH ${topic_records}
SELECT ${fields}, message_id
FROM (FROM topic_records UNION ALL BY NAME FROM drug_registry) WHERE sodangky IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sodangky
    ORDER BY lastmodificationtime DESC NULLS LAST, message_id DESC NULLS LAST, pos DESC) = 1
