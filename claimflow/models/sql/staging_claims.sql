SELECT
    claim_id, member_id, provider_id, diagnosis, claim_ts, amount, paid_amt, status,
    CASE WHEN amount > 0 THEN paid_amt / amount END AS reimbursement_ratio,
    turnaround_days, claim_value_bucket, (claim_value_bucket = 'HIGH')::INT AS high_value_flag,
    ingestion_ts, year(claim_ts)::INT AS year, month(claim_ts)::INT AS month
FROM ${current_claims}
