CASE WHEN contains(diachisanxuat, nuocsanxuat) THEN diachisanxuat
    ELSE coalesce(diachisanxuat || ', ' || nuocsanxuat, diachisanxuat, nuocsanxuat)
END AS fulladdress
