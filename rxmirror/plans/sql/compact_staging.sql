SELECT *, count(*) OVER (PARTITION BY ${fields}) AS copies FROM drug_staging
QUALIFY row_number() OVER (PARTITION BY ${fields} ORDER BY arrival_id DESC) = 1
