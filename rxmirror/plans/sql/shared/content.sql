idthuoc, phanloaithuocenum, tencongtydangky, diachidangky, nuocdangky, congtydangkyid,
tencongtysanxuat, diachisanxuat, nuocsanxuat, congtysanxuatid, fulladdress, sodangkycu,
tenthuoc, dotcap, ngaycapsodangky, ngayhethansodangky, ngaygiahansodangky, soquyetdinh,
thongtinrutsodangky, dangbaoche, donggoi, hamluong, hoatchatchinh, tieuchuan, tieuchuanid,
tuoitho, creationtime
