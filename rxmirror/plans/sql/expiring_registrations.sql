SELECT sodangky, tenthuoc, congtydangkyid, ngayhethansodangky,
    (ngayhethansodangky::DATE - DATE '2025-07-01')::INTEGER AS days_left
FROM drug_registry r
WHERE ngayhethansodangky > TIMESTAMP '2025-07-01'
    AND ngayhethansodangky <= TIMESTAMP '2025-07-01' + INTERVAL 180 DAY
    AND NOT ${withdrawn}
    AND NOT EXISTS (
        SELECT 1 FROM drug_registry s
        WHERE s.sodangkycu = r.sodangky AND s.sodangkycu <> '' AND s.sodangky <> r.sodangky
    )
