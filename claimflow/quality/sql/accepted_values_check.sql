WITH failing (table_name, column_name, bad_value, ingestion_ts) AS (
    SELECT 'claim_loads', 'status', status, ingestion_ts
    FROM claim_loads WHERE status NOT IN ('PAID', 'DENIED', 'PENDING', 'REJECTED')
    UNION ALL
    SELECT 'member_loads', 'gender', gender, ingestion_ts
    FROM member_loads WHERE gender NOT IN ('M', 'F', 'OTHER')
)
SELECT
    table_name, column_name, bad_value, count(*) AS row_count,
    min(ingestion_ts) AS first_seen_ts, max(ingestion_ts) AS last_seen_ts
FROM failing
GROUP BY ALL
