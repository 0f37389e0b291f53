SELECT claim_id, member_id, provider_id, diagnosis, claim_ts, amount, paid_amt, status, year, month
FROM ${staging_claims}
WHERE claim_ts >= '2024-11-01' AND claim_ts < '2025-02-01'
