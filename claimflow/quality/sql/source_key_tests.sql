WITH listed (table_name, ingestion_ts, id, copies, variants) AS (
    SELECT 'member_loads', ingestion_ts, member_id, count(*), count(DISTINCT member_loads)
    FROM member_loads GROUP BY ingestion_ts, member_id
    UNION ALL
    SELECT 'provider_loads', ingestion_ts, provider_id, count(*), count(DISTINCT provider_loads)
    FROM provider_loads GROUP BY ingestion_ts, provider_id
)
SELECT
    table_name, ingestion_ts, sum(copies)::BIGINT AS row_count,
    sum(if(id IS NULL, copies, 0))::BIGINT AS null_ids,
    count(id) FILTER (copies > 1) AS repeated_ids,
    count(id) FILTER (variants > 1) AS conflicting_ids,
    if(null_ids = 0 AND repeated_ids = 0, 'PASS', 'FAIL') AS status
FROM listed
GROUP BY table_name, ingestion_ts
