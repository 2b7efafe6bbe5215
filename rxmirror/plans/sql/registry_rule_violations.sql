WITH counted AS (
    SELECT *, regexp_replace(lower(sodangky), '[ \t\r\n]', '', 'g') AS plain_key,
        count(*) OVER (PARTITION BY plain_key) AS same_key,
        count(idthuoc) OVER (PARTITION BY idthuoc) AS same_id,
        sodangkycu IN (SELECT sodangky FROM drug_registry) AS former_is_known
    FROM drug_registry
)
SELECT * FROM (
    SELECT sodangky, unnest([
        CASE WHEN plain_key = '' THEN 'blank_key' END,
        CASE WHEN same_key > 1 THEN 'key_variant' END,
        CASE WHEN same_id > 1 THEN 'repeated_drug_id' END,
        CASE WHEN ngayhethansodangky < ngaycapsodangky THEN 'expiry_before_issue' END,
        CASE WHEN ngaygiahansodangky < ngaycapsodangky THEN 'renewal_before_issue' END,
        CASE WHEN lastmodificationtime < creationtime THEN 'modified_before_created' END,
        CASE WHEN lastmodificationtime > TIMESTAMP '2025-07-01' THEN 'modified_in_future' END,
        CASE WHEN sodangkycu <> '' AND NOT former_is_known THEN 'unknown_former_number' END
    ]) AS rule
    FROM counted
)
WHERE rule IS NOT NULL
