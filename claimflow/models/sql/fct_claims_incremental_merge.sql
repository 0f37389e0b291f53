WITH rows_by_run AS (
    SELECT
        claim_id,
        1 + (ingestion_ts >= '2025-01-01')::INT + (ingestion_ts >= '2025-10-01')::INT AS run
    FROM claim_loads
)
SELECT *
FROM ${fct_claims_full_refresh}
JOIN (
    SELECT claim_id, min(run) AS inserted_run, max(run) AS written_run FROM rows_by_run GROUP BY 1
) USING (claim_id)
