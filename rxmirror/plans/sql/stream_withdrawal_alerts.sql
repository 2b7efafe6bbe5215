WITH ${topic_records}
SELECT sodangky, t.thongtinrutsodangky AS letter_url, message_id, sent_at, r.tenthuoc,
    r.congtydangkyid
FROM topic_records t JOIN drug_registry r USING (sodangky)
WHERE t.thongtinrutsodangky <> '' AND coalesce(r.thongtinrutsodangky, '') = ''
QUALIFY row_number() OVER (PARTITION BY sodangky, letter_url ORDER BY message_id) = 1
