-- The three cleaning jobs, with the records of the CSV files in place of the raw tables.
WITH raw_claims AS ${landed_claims},
    raw_members AS ${read_members_csv},
    raw_providers AS ${read_providers_csv}
SELECT
    'claims' AS dataset, year, month, count(*) AS row_count,
    count(DISTINCT claim_id) AS distinct_ids, coalesce(sum(amount), 0) AS total_amount
FROM ${clean_claims_job} GROUP BY year, month
UNION ALL
SELECT 'members', join_year, join_month, count(*), count(DISTINCT member_id), NULL
FROM ${clean_members_job} GROUP BY join_year, join_month
UNION ALL
SELECT 'providers', join_year, join_month, count(*), count(DISTINCT provider_id), NULL
FROM ${clean_providers_job} GROUP BY join_year, join_month
