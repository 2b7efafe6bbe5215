texts AS MATERIALIZED (
    SELECT *, try_cast(try(decode(payload)) AS JSON) AS doc FROM topic_messages
),
elements AS MATERIALIZED (
    SELECT *, CASE json_type(doc) WHEN 'ARRAY' THEN json_extract(doc, '$[*]')
        WHEN 'OBJECT' THEN [doc] END AS found
    FROM texts
),
messages AS (
    SELECT message_id, sent_at, payload,
        CASE WHEN len([e FOR e IN found IF json_type(e) NOT IN ('OBJECT', 'NULL')]) = 0
            THEN found END AS records
    FROM elements
)
