WITH ${archive},
zoned AS (
    SELECT record_id, list_transform([${times}], ${portal_zone}) AS texts
    FROM archive
)
SELECT record_id,
    t[1] AS ngaycapsodangky,
    t[2] AS ngayhethansodangky,
    t[3] AS ngaygiahansodangky,
    t[4] AS creationtime,
    t[5] AS lastmodificationtime,
    (list_count(texts) - list_count(t))::INTEGER AS bad_times
FROM (SELECT *, list_transform(texts, ${read_time}) AS t FROM zoned)
