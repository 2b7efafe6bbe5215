WITH ${topic_records}
SELECT 'archive' AS table_name, ${key_counts}
FROM (SELECT sodangky AS key, count(*) AS n FROM portal_records GROUP BY 1)
UNION ALL
SELECT 'topic' AS table_name, ${key_counts}
FROM (SELECT sodangky AS key, count(*) AS n FROM topic_texts GROUP BY 1)
UNION ALL
SELECT 'staging' AS table_name, ${key_counts}
FROM (SELECT sodangky AS key, count(*) AS n FROM drug_staging GROUP BY 1)
UNION ALL
SELECT 'main' AS table_name, ${key_counts}
FROM (SELECT sodangky AS key, count(*) AS n FROM drug_registry GROUP BY 1)
