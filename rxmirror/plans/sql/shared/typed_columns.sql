* EXCLUDE (n, t) REPLACE (
    n[1]::BIGINT AS idthuoc,
    n[2] AS phanloaithuocenum,
    n[3]::BIGINT AS congtydangkyid,
    n[4]::BIGINT AS congtysanxuatid,
    t[1] AS ngaycapsodangky,
    t[2] AS ngayhethansodangky,
    t[3] AS ngaygiahansodangky,
    t[4] AS creationtime,
    t[5] AS lastmodificationtime)
