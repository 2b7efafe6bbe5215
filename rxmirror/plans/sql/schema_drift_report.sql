WITH ${fetches},
objects AS (SELECT fetch_id, item FROM items WHERE json_type(item) = 'OBJECT'),
members AS (SELECT fetch_id, m.key, m.type, m.value FROM objects, json_each(item) m),
paths AS (
    SELECT fetch_id, key AS path, type FROM members
    UNION ALL
    SELECT fetch_id, m.key || '.' || c.key, c.type
    FROM members m, json_each(m.value) c WHERE m.type = 'OBJECT'
)
SELECT path,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type) END AS json_type,
    count(*) AS item_count,
    ((SELECT count(*) FROM objects) - sum(count(*)) OVER (PARTITION BY path))::BIGINT
        AS items_without_path,
    min(fetch_id) AS first_fetch_id,
    path IN (
        'congTyDangKy', 'congTySanXuat', 'thongTinDangKyThuoc', 'thongTinRutSoDangKy',
        'thongTinThuocCoBan', 'id', 'phanLoaiThuocEnum', 'congTyDangKy.tenCongTyDangKy',
        'congTyDangKy.diaChiDangKy', 'congTyDangKy.nuocDangKy', 'congTyDangKyId',
        'congTySanXuat.tenCongTySanXuat', 'congTySanXuat.diaChiSanXuat',
        'congTySanXuat.nuocSanXuat', 'congTySanXuatId', 'soDangKy', 'soDangKyCu', 'tenThuoc',
        'thongTinDangKyThuoc.dotCap', 'thongTinDangKyThuoc.ngayCapSoDangKy',
        'thongTinDangKyThuoc.ngayHetHanSoDangKy', 'thongTinDangKyThuoc.ngayGiaHanSoDangKy',
        'thongTinDangKyThuoc.soQuyetDinh', 'thongTinRutSoDangKy.urlCongVanRutSoDangKy',
        'thongTinThuocCoBan.dangBaoChe', 'thongTinThuocCoBan.dongGoi',
        'thongTinThuocCoBan.hamLuong', 'thongTinThuocCoBan.hoatChatChinh',
        'thongTinThuocCoBan.tieuChuan', 'thongTinThuocCoBan.tieuChuanId',
        'thongTinThuocCoBan.tuoiTho', 'creationTime', 'lastModificationTime'
    ) AS known
FROM paths GROUP BY 1, 2
