idthuoc, phanloaithuocenum, congtydangkyid, congtysanxuatid
