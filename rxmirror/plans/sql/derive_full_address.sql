WITH ${archive}
SELECT record_id, diachisanxuat, nuocsanxuat, fulladdress FROM archive
