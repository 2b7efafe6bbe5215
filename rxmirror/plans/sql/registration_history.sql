WITH ${versions},
one_per_time AS (
    SELECT *, row(${content}) AS content FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY sodangky, lastmodificationtime ORDER BY arrival_id DESC NULLS LAST) = 1
),
changes AS (
    SELECT * FROM one_per_time
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY sodangky ORDER BY lastmodificationtime)
)
SELECT ${fields}, row_number() OVER timeline AS version_no,
    lead(lastmodificationtime) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW timeline AS (PARTITION BY sodangky ORDER BY lastmodificationtime)
