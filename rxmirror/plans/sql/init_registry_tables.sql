SELECT 'main' AS table_name, ${key_counts}
FROM (SELECT sodangky AS key, count(*) AS n FROM drug_registry GROUP BY 1)
UNION ALL
SELECT 'staging' AS table_name, ${key_counts}
FROM (SELECT sodangky AS key, count(*) AS n FROM drug_staging GROUP BY 1)
UNION ALL
SELECT 'cursor' AS table_name, ${key_counts}
FROM (SELECT job_name AS key, count(*) AS n FROM crawl_cursors GROUP BY 1)
