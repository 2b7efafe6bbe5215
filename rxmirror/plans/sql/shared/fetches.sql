bodies AS MATERIALIZED (
    SELECT * EXCLUDE (body), try_cast(body AS JSON) AS doc FROM portal_pages
),
listings AS MATERIALIZED (
    SELECT *, CASE WHEN json_type(doc, '$.result.items') = 'ARRAY'
        THEN json_extract(doc, '$.result.items[*]') END AS found
    FROM bodies
),
fetches AS (
    SELECT * EXCLUDE (found),
        CASE WHEN len([e FOR e IN found IF json_type(e) NOT IN ('OBJECT', 'NULL')]) = 0
            THEN found END AS items
    FROM listings
),
items AS (
    SELECT fetch_id, run_id, skip_count, (generate_subscripts(items, 1) - 1)::INTEGER AS pos,
        CASE WHEN json_type(doc, '$.result.totalCount') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.result.totalCount' AS BIGINT) END AS total_count,
        unnest(items) AS item
    FROM fetches
)
