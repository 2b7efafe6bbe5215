WITH ${fetches}
SELECT fetch_id, pos, total_count,
    item ->> 'id' AS id,
    item ->> 'phanLoaiThuocEnum' AS phanloaithuocenum,
    item ->> 'congTyDangKyId' AS congtydangkyid,
    item ->> 'congTySanXuatId' AS congtysanxuatid,
    item ->> 'soDangKy' AS sodangky,
    item ->> 'soDangKyCu' AS sodangkycu,
    item ->> 'tenThuoc' AS tenthuoc,
    CASE WHEN json_type(item, '$.congTyDangKy') = 'OBJECT' THEN {
        tencongtydangky: (item ->> '$.congTyDangKy.tenCongTyDangKy'),
        diachidangky: (item ->> '$.congTyDangKy.diaChiDangKy'),
        nuocdangky: (item ->> '$.congTyDangKy.nuocDangKy')
    } END AS congtydangky,
    CASE WHEN json_type(item, '$.congTySanXuat') = 'OBJECT' THEN {
        tencongtysanxuat: (item ->> '$.congTySanXuat.tenCongTySanXuat'),
        diachisanxuat: (item ->> '$.congTySanXuat.diaChiSanXuat'),
        nuocsanxuat: (item ->> '$.congTySanXuat.nuocSanXuat')
    } END AS congtysanxuat,
    CASE WHEN json_type(item, '$.thongTinDangKyThuoc') = 'OBJECT' THEN {
        dotcap: (item ->> '$.thongTinDangKyThuoc.dotCap'),
        ngaycapsodangky: (item ->> '$.thongTinDangKyThuoc.ngayCapSoDangKy'),
        ngayhethansodangky: (item ->> '$.thongTinDangKyThuoc.ngayHetHanSoDangKy'),
        ngaygiahansodangky: (item ->> '$.thongTinDangKyThuoc.ngayGiaHanSoDangKy'),
        soquyetdinh: (item ->> '$.thongTinDangKyThuoc.soQuyetDinh')
    } END AS thongtindangkythuoc,
    CASE WHEN json_type(item, '$.thongTinRutSoDangKy') = 'OBJECT' THEN {
        urlcongvanrutsodangky: (item ->> '$.thongTinRutSoDangKy.urlCongVanRutSoDangKy')
    } END AS thongtinrutsodangky,
    CASE WHEN json_type(item, '$.thongTinThuocCoBan') = 'OBJECT' THEN {
        dangbaoche: (item ->> '$.thongTinThuocCoBan.dangBaoChe'),
        donggoi: (item ->> '$.thongTinThuocCoBan.dongGoi'),
        hamluong: (item ->> '$.thongTinThuocCoBan.hamLuong'),
        hoatchatchinh: (item ->> '$.thongTinThuocCoBan.hoatChatChinh'),
        tieuchuan: (item ->> '$.thongTinThuocCoBan.tieuChuan'),
        tieuchuanid: (item ->> '$.thongTinThuocCoBan.tieuChuanId'),
        tuoitho: (item ->> '$.thongTinThuocCoBan.tuoiTho')
    } END AS thongtinthuoccoban,
    item ->> 'creationTime' AS creationtime,
    item ->> 'lastModificationTime' AS lastmodificationtime
FROM items
