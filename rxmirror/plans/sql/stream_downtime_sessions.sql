WITH gaps AS (
    SELECT *, sent_at > lag(sent_at) OVER (ORDER BY sent_at) + INTERVAL 30 MINUTE AS after_gap
    FROM topic_messages
),
sessions AS (
    SELECT min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS messages,
        coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
    FROM (SELECT *, count(*) FILTER (after_gap) OVER (ORDER BY sent_at) AS number FROM gaps)
    GROUP BY number
)
SELECT *, lead(session_start) OVER (ORDER BY session_start) AS next_session_start,
    coalesce(next_session_start > session_end + INTERVAL 6 HOUR, false) AS downtime
FROM sessions
