WITH stored AS (
    SELECT claim_id, member_id, claim_ts::DATE AS claim_date
    FROM claim_loads
    WHERE ingestion_ts < '2025-10-01'
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingestion_ts DESC) = 1
), batch AS (
    SELECT * FROM ${current_claims} WHERE ingestion_ts >= '2025-10-01'
), affected AS (
    SELECT member_id, claim_date FROM batch
    UNION
    SELECT member_id, claim_date FROM stored SEMI JOIN batch USING (claim_id)
)
SELECT
    a.member_id, a.claim_date, coalesce(total_claims, 0) AS total_claims, total_claimed_amount,
    total_paid_amount, avg_reimbursement_ratio,
    CASE
        WHEN NOT EXISTS (
            FROM stored s
            WHERE s.member_id = a.member_id AND s.claim_date IS NOT DISTINCT FROM a.claim_date
        ) THEN 'INSERT'
        WHEN mart.total_claims IS NULL THEN 'DELETE'
        ELSE 'UPDATE'
    END AS change_type
FROM affected a
LEFT JOIN ${fct_member_claims_daily} mart
    ON mart.member_id = a.member_id AND mart.claim_date IS NOT DISTINCT FROM a.claim_date
