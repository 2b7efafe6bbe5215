SELECT record_id, run_id, skip_count, reason
FROM (
    SELECT *, unnest([
        CASE WHEN congtydangky IS NULL OR congtysanxuat IS NULL OR thongtindangkythuoc IS NULL
            OR thongtinrutsodangky IS NULL OR thongtinthuoccoban IS NULL THEN 'null_object' END,
        CASE WHEN congtysanxuat IS NOT NULL AND congtysanxuat.diachisanxuat IS NULL
            THEN 'null_address' END,
        CASE WHEN congtysanxuat IS NOT NULL AND congtysanxuat.nuocsanxuat IS NULL
            THEN 'null_country' END,
        CASE WHEN sodangky IS NULL THEN 'null_key' END,
        CASE WHEN lastmodificationtime IS NULL THEN 'null_version'
            WHEN list_transform([lastmodificationtime], ${read_time})[1] IS NULL
            THEN 'bad_version' END
    ]) AS reason
    FROM portal_records
)
WHERE reason IS NOT NULL
