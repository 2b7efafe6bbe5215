WITH lives AS (
    SELECT nullif(lower(trim(dangbaoche, ${white_space})), '') AS dosage_form,
        regexp_extract(lower(trim(tuoitho, ${white_space})), '^(\d+(?:[.,]\d+)?) *(năm|year)?',
            ['amount', 'unit']) AS life,
        try_cast(replace(life['amount'], ',', '.') AS DOUBLE)
            * if(life['unit'] <> '', 12, 1) AS months
    FROM drug_registry
)
SELECT dosage_form, count(*) AS registrations, count(months) AS readable, min(months) AS min_months,
    median(months) AS median_months, avg(months) AS mean_months, max(months) AS max_months
FROM lives GROUP BY 1
