WITH ${promoted}
SELECT arrival_id, batch_id, staged_rows, ${fields}
FROM winners JOIN (SELECT sodangky, count(*) AS staged_rows FROM drug_staging GROUP BY 1)
    USING (sodangky)
