SELECT user_id, event_id, ts, event_type, value, props,
    CASE WHEN min(ts) OVER (PARTITION BY user_id) > TIMESTAMP '2024-01-29' THEN 'inserted'
        WHEN ts > TIMESTAMP '2024-01-28' THEN 'updated' ELSE 'untouched' END AS action
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC,
    event_type DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST) = 1
