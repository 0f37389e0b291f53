-- The fact of all loads, the clean delivery being one more if it is later than the others.
WITH claim_loads AS (
    FROM main.claim_loads
    UNION ALL
    SELECT
        claim_id, member_id, provider_id, diagnosis, claim_ts, amount, paid_amt, status,
        adjudicated_ts, ingestion_ts
    FROM ${clean_claims_job}
    WHERE ingestion_ts > ALL (SELECT ingestion_ts FROM main.claim_loads)
)
SELECT * FROM ${fct_claims_full_refresh}
