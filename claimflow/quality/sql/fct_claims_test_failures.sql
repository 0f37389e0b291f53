-- A fact that was built correctly can fail only these two tests.
SELECT
    if(amount IS NULL, 'not_null_amount', 'paid_within_amount') AS test_name,
    claim_id, member_id, provider_id, amount, paid_amt, status, ingestion_ts
FROM ${current_claims}
WHERE amount IS NULL OR paid_amt > amount
