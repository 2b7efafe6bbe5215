WITH mentions(company_id, name, address, country, is_registrant, sodangky, version) AS (
    SELECT congtydangkyid, tencongtydangky, diachidangky, nuocdangky, true, sodangky,
        lastmodificationtime
    FROM drug_registry
    UNION ALL
    SELECT congtysanxuatid, tencongtysanxuat, diachisanxuat, nuocsanxuat, false, sodangky,
        lastmodificationtime
    FROM drug_registry
)
SELECT company_id, name, address, country,
    count(*) FILTER (is_registrant) OVER company AS registered,
    count(*) FILTER (NOT is_registrant) OVER company AS manufactured,
    count(DISTINCT name) OVER company AS name_spellings
FROM mentions WHERE company_id IS NOT NULL
WINDOW company AS (PARTITION BY company_id)
QUALIFY row_number() OVER (
    PARTITION BY company_id ORDER BY version DESC NULLS LAST, sodangky DESC, is_registrant DESC) = 1
