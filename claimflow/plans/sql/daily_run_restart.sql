WITH member_loads AS (
    FROM main.member_loads
    UNION ALL
    SELECT member_id, member_name, age, gender, state, join_ts, ingestion_ts
    FROM ${clean_members_job}
    WHERE ingestion_ts > ALL (SELECT ingestion_ts FROM main.member_loads)
), stored (table_name, id, ingestion_ts) AS (
    SELECT 'CLAIMS', claim_id, ingestion_ts FROM ${clean_claims_job}
    UNION ALL SELECT 'MEMBERS', member_id::VARCHAR, ingestion_ts FROM ${clean_members_job}
    UNION ALL SELECT 'PROVIDERS', provider_id::VARCHAR, ingestion_ts FROM ${clean_providers_job}
    UNION ALL SELECT 'fct_claims', claim_id, ingestion_ts FROM ${daily_run_end_to_end}
    UNION ALL SELECT 'members_snapshot', member_id::VARCHAR, ingestion_ts FROM ${members_snapshot}
), names (table_name) AS (
    SELECT unnest(['CLAIMS', 'MEMBERS', 'PROVIDERS', 'fct_claims', 'members_snapshot'])
)
SELECT
    table_name, count(ingestion_ts) AS row_count, count(DISTINCT id) AS distinct_ids,
    count(*) FILTER (ingestion_ts = '2025-11-08 06:00:00') AS rows_from_run
FROM names LEFT JOIN stored USING (table_name)
GROUP BY table_name
