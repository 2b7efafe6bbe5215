${fetches},
item_texts AS (
    SELECT fetch_id, run_id, skip_count, pos,
        item ->> '$.id' AS idthuoc,
        item ->> '$.phanLoaiThuocEnum' AS phanloaithuocenum,
        item ->> '$.congTyDangKy.tenCongTyDangKy' AS tencongtydangky,
        item ->> '$.congTyDangKy.diaChiDangKy' AS diachidangky,
        item ->> '$.congTyDangKy.nuocDangKy' AS nuocdangky,
        item ->> '$.congTyDangKyId' AS congtydangkyid,
        item ->> '$.congTySanXuat.tenCongTySanXuat' AS tencongtysanxuat,
        item ->> '$.congTySanXuat.diaChiSanXuat' AS diachisanxuat,
        item ->> '$.congTySanXuat.nuocSanXuat' AS nuocsanxuat,
        item ->> '$.congTySanXuatId' AS congtysanxuatid,
        ${full_address},
        item ->> '$.soDangKy' AS sodangky,
        item ->> '$.soDangKyCu' AS sodangkycu,
        item ->> '$.tenThuoc' AS tenthuoc,
        item ->> '$.thongTinDangKyThuoc.dotCap' AS dotcap,
        item ->> '$.thongTinDangKyThuoc.ngayCapSoDangKy' AS ngaycapsodangky,
        item ->> '$.thongTinDangKyThuoc.ngayHetHanSoDangKy' AS ngayhethansodangky,
        item ->> '$.thongTinDangKyThuoc.ngayGiaHanSoDangKy' AS ngaygiahansodangky,
        item ->> '$.thongTinDangKyThuoc.soQuyetDinh' AS soquyetdinh,
        item ->> '$.thongTinRutSoDangKy.urlCongVanRutSoDangKy' AS thongtinrutsodangky,
        item ->> '$.thongTinThuocCoBan.dangBaoChe' AS dangbaoche,
        item ->> '$.thongTinThuocCoBan.dongGoi' AS donggoi,
        item ->> '$.thongTinThuocCoBan.hamLuong' AS hamluong,
        item ->> '$.thongTinThuocCoBan.hoatChatChinh' AS hoatchatchinh,
        item ->> '$.thongTinThuocCoBan.tieuChuan' AS tieuchuan,
        item ->> '$.thongTinThuocCoBan.tieuChuanId' AS tieuchuanid,
        item ->> '$.thongTinThuocCoBan.tuoiTho' AS tuoitho,
        item ->> '$.creationTime' AS creationtime,
        item ->> '$.lastModificationTime' AS lastmodificationtime
    FROM items
),
item_records AS (
    SELECT ${typed_columns} FROM (SELECT *, ${readings} FROM item_texts)
),
planned AS (
    SELECT job_name, run_id, unnest(range(0, total_count + 100, 100)) AS skip_count
    FROM crawl_runs WHERE total_count >= 0
),
pages AS (
    SELECT job_name, run_id, skip_count, min(fetch_id) FILTER (items IS NOT NULL) AS fetch_id
    FROM planned LEFT JOIN fetches USING (run_id, skip_count) GROUP BY ALL
),
complete_pages AS (
    SELECT * FROM pages QUALIFY bool_and(fetch_id IS NOT NULL) OVER (PARTITION BY run_id)
),
extracted AS (
    SELECT job_name, r.*
    FROM item_records r JOIN complete_pages USING (fetch_id) LEFT JOIN crawl_cursors USING (job_name)
    WHERE lastmodificationtime > coalesce(last_crawl_time - INTERVAL 24 HOUR, '-infinity')
)
