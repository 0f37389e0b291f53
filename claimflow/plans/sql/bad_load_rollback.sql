WITH withdrawn AS (
    SELECT claim_id, count(DISTINCT ingestion_ts) AS withdrawn_versions
    FROM claim_loads
    WHERE ingestion_ts::DATE BETWEEN '2025-09-15' AND '2025-09-17'
    GROUP BY claim_id
), remaining AS (
    SELECT *
    FROM claim_loads
    WHERE ingestion_ts::DATE NOT BETWEEN '2025-09-15' AND '2025-09-17'
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingestion_ts DESC) = 1
)
SELECT
    claim_id,
    CASE
        WHEN remaining.claim_id IS NULL THEN 'DELETED'
        WHEN remaining.ingestion_ts >= '2025-09-18' THEN 'KEPT'
        ELSE 'RESTORED'
    END AS action,
    withdrawn_versions, earlier.paid_amt AS paid_before, remaining.member_id, remaining.claim_ts,
    remaining.amount, remaining.paid_amt, remaining.status, remaining.ingestion_ts
FROM withdrawn
JOIN ${current_claims} earlier USING (claim_id)
LEFT JOIN remaining USING (claim_id)
