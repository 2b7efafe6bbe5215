(coalesce(thongtinrutsodangky, '') <> '')
