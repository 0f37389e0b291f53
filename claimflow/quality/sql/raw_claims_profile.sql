WITH names (column_name) AS (
    SELECT unnest([
        'claim_id', 'member_id', 'provider_id', 'diagnosis', 'claim_date', 'status',
        'adjudicated_date'
    ])
), cells AS (
    SELECT column_name, value, coalesce(trim(value, ' ') <> '', false) AS present
    FROM raw_claims UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        claim_id, member_id, provider_id, diagnosis, claim_date, status, adjudicated_date
    ))
)
SELECT
    column_name,
    count(present) AS row_count,
    count(*) FILTER (NOT present) AS missing,
    count(*) FILTER (present AND (value LIKE ' %' OR value LIKE '% ')) AS padded,
    count(DISTINCT value) FILTER (present) AS distinct_values,
    count(*) FILTER (present AND CASE
        WHEN column_name IN ('member_id', 'provider_id')
        THEN try_cast(regexp_extract(value, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) IS NULL
        WHEN column_name IN ('claim_date', 'adjudicated_date')
        THEN try_cast(
            regexp_extract(value, '^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?$') AS TIMESTAMP
        ) IS NULL
    END) AS unparseable,
    max(length(value))::INT AS max_length
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
