${messages},
message_elements AS (
    SELECT message_id, sent_at, (generate_subscripts(records, 1) - 1)::INTEGER AS pos,
        unnest(records) AS element
    FROM messages
),
topic_texts AS (
    SELECT message_id, sent_at, pos, coalesce(json_type(element), 'NULL') = 'NULL' AS is_null,
        element ->> 'idThuoc' AS idthuoc,
        element ->> 'phanLoaiThuocEnum' AS phanloaithuocenum,
        element ->> 'tenCongTyDangKy' AS tencongtydangky,
        element ->> 'diaChiDangKy' AS diachidangky,
        element ->> 'nuocDangKy' AS nuocdangky,
        element ->> 'congTyDangKyId' AS congtydangkyid,
        element ->> 'tenCongTySanXuat' AS tencongtysanxuat,
        element ->> 'diaChiSanXuat' AS diachisanxuat,
        element ->> 'nuocSanXuat' AS nuocsanxuat,
        element ->> 'congTySanXuatId' AS congtysanxuatid,
        element ->> 'fullAddress' AS fulladdress,
        element ->> 'soDangKy' AS sodangky,
        element ->> 'soDangKyCu' AS sodangkycu,
        element ->> 'tenThuoc' AS tenthuoc,
        element ->> 'dotCap' AS dotcap,
        element ->> 'ngayCapSoDangKy' AS ngaycapsodangky,
        element ->> 'ngayHetHanSoDangKy' AS ngayhethansodangky,
        element ->> 'ngayGiaHanSoDangKy' AS ngaygiahansodangky,
        element ->> 'soQuyetDinh' AS soquyetdinh,
        element ->> 'thongTinRutSoDangKy' AS thongtinrutsodangky,
        element ->> 'dangBaoChe' AS dangbaoche,
        element ->> 'dongGoi' AS donggoi,
        element ->> 'hamLuong' AS hamluong,
        element ->> 'hoatChatChinh' AS hoatchatchinh,
        element ->> 'tieuChuan' AS tieuchuan,
        element ->> 'tieuChuanId' AS tieuchuanid,
        element ->> 'tuoiTho' AS tuoitho,
        element ->> 'creationTime' AS creationtime,
        element ->> 'lastModificationTime' AS lastmodificationtime
    FROM message_elements
),
topic_records AS (
    SELECT ${typed_columns} FROM (SELECT *, ${readings} FROM topic_texts)
)
