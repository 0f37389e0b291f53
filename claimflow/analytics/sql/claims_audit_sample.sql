WITH placed AS (
    SELECT
        claim_id, status, claim_value_bucket, amount, count(*) OVER stratum AS stratum_claims,
        row_number() OVER (stratum ORDER BY sha256('audit:' || claim_id)) AS place
    FROM ${current_claims}
    WINDOW stratum AS (PARTITION BY status, claim_value_bucket)
)
SELECT
    * EXCLUDE (place),
    ceil(stratum_claims / if(claim_value_bucket = 'HIGH', 10, 100))::BIGINT AS stratum_sampled,
    stratum_claims / stratum_sampled AS weight
FROM placed
WHERE place <= stratum_sampled
