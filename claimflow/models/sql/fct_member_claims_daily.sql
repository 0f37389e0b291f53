SELECT
    member_id, claim_ts::DATE AS claim_date, count(*) AS total_claims,
    sum(amount::DECIMAL(18, 4))::DOUBLE AS total_claimed_amount,
    sum(paid_amt::DECIMAL(18, 4))::DOUBLE AS total_paid_amount,
    avg(reimbursement_ratio) AS avg_reimbursement_ratio
FROM ${fct_claims_full_refresh}
GROUP BY ALL
