archive AS (
    SELECT record_id, run_id, skip_count,
        r.id AS idthuoc,
        phanloaithuocenum,
        r.congtydangky.tencongtydangky AS tencongtydangky,
        r.congtydangky.diachidangky AS diachidangky,
        r.congtydangky.nuocdangky AS nuocdangky,
        congtydangkyid,
        r.congtysanxuat.tencongtysanxuat AS tencongtysanxuat,
        r.congtysanxuat.diachisanxuat AS diachisanxuat,
        r.congtysanxuat.nuocsanxuat AS nuocsanxuat,
        congtysanxuatid,
        ${full_address},
        sodangky,
        sodangkycu,
        tenthuoc,
        r.thongtindangkythuoc.dotcap AS dotcap,
        r.thongtindangkythuoc.ngaycapsodangky AS ngaycapsodangky,
        r.thongtindangkythuoc.ngayhethansodangky AS ngayhethansodangky,
        r.thongtindangkythuoc.ngaygiahansodangky AS ngaygiahansodangky,
        r.thongtindangkythuoc.soquyetdinh AS soquyetdinh,
        r.thongtinrutsodangky.urlcongvanrutsodangky AS thongtinrutsodangky,
        r.thongtinthuoccoban.dangbaoche AS dangbaoche,
        r.thongtinthuoccoban.donggoi AS donggoi,
        r.thongtinthuoccoban.hamluong AS hamluong,
        r.thongtinthuoccoban.hoatchatchinh AS hoatchatchinh,
        r.thongtinthuoccoban.tieuchuan AS tieuchuan,
        r.thongtinthuoccoban.tieuchuanid AS tieuchuanid,
        r.thongtinthuoccoban.tuoitho AS tuoitho,
        creationtime,
        lastmodificationtime
    FROM portal_records r
)
