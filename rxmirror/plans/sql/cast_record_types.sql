WITH ${archive}
SELECT record_id,
    n[1]::BIGINT AS idthuoc,
    n[2] AS phanloaithuocenum,
    n[3]::BIGINT AS congtydangkyid,
    n[4]::BIGINT AS congtysanxuatid,
    tieuchuanid,
    (list_count(texts) - list_count(n))::INTEGER AS bad_numbers
FROM (SELECT record_id, tieuchuanid, [${numbers}] AS texts, ${readings} FROM archive)
