WITH ${topic_records},
counts AS (
    SELECT date_trunc('hour', sent_at) - to_hours(back) AS window_start, congtydangkyid,
        count(*) AS records
    FROM topic_records, range(6) hours(back) WHERE congtydangkyid IS NOT NULL GROUP BY 1, 2
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY records DESC, congtydangkyid)::INTEGER
        AS place,
    congtydangkyid, records,
    sum(records) OVER (PARTITION BY window_start)::BIGINT AS window_records
FROM counts QUALIFY place <= 5
