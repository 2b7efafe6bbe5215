WITH ${archive}
SELECT run_id, skip_count, count(*) AS record_count, to_json(list({
    'idThuoc': idthuoc,
    'phanLoaiThuocEnum': phanloaithuocenum,
    'tenCongTyDangKy': tencongtydangky,
    'diaChiDangKy': diachidangky,
    'nuocDangKy': nuocdangky,
    'congTyDangKyId': congtydangkyid,
    'tenCongTySanXuat': tencongtysanxuat,
    'diaChiSanXuat': diachisanxuat,
    'nuocSanXuat': nuocsanxuat,
    'congTySanXuatId': congtysanxuatid,
    'fullAddress': fulladdress,
    'soDangKy': sodangky,
    'soDangKyCu': sodangkycu,
    'tenThuoc': tenthuoc,
    'dotCap': dotcap,
    'ngayCapSoDangKy': ngaycapsodangky,
    'ngayHetHanSoDangKy': ngayhethansodangky,
    'ngayGiaHanSoDangKy': ngaygiahansodangky,
    'soQuyetDinh': soquyetdinh,
    'thongTinRutSoDangKy': thongtinrutsodangky,
    'dangBaoChe': dangbaoche,
    'dongGoi': donggoi,
    'hamLuong': hamluong,
    'hoatChatChinh': hoatchatchinh,
    'tieuChuan': tieuchuan,
    'tieuChuanId': tieuchuanid,
    'tuoiTho': tuoitho,
    'creationTime': creationtime,
    'lastModificationTime': lastmodificationtime
} ORDER BY record_id))::VARCHAR AS payload
FROM archive GROUP BY run_id, skip_count
