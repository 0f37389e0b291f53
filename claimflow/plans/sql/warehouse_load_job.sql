WITH counts AS (
    SELECT 'CLAIMS' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM ${clean_claims_job}
    UNION ALL BY NAME
    SELECT 'MEMBERS' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM ${clean_members_job}
    UNION ALL BY NAME
    SELECT 'PROVIDERS' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM ${clean_providers_job}
)
SELECT table_name, upper(name) AS column_name, row_count, row_count - value AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)))
