SELECT message_id, sent_at, octet_length(payload)::INTEGER AS payload_bytes,
    md5(payload) AS payload_md5
FROM topic_messages
