WITH ${topic_records},
clocks AS (
    SELECT message_id, sent_at, max(sent_at) OVER (ORDER BY message_id) AS clock,
        sent_at < clock - INTERVAL 24 HOUR AS late
    FROM topic_messages
)
SELECT 'emitted' AS outcome, message_id, pos, sent_at, ${fields}
FROM topic_records JOIN clocks USING (message_id, sent_at) WHERE sodangky IS NOT NULL AND NOT late
QUALIFY coalesce(
    lag(clock) OVER (PARTITION BY ${fields} ORDER BY message_id, pos) < clock - INTERVAL 24 HOUR,
    true)
UNION ALL BY NAME
SELECT 'late' AS outcome, message_id, -1 AS pos, sent_at FROM clocks WHERE late
