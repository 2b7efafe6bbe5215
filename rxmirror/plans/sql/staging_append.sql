SELECT * FROM drug_staging
