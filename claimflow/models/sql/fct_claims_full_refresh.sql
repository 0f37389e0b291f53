SELECT
    claim_id, member_id, provider_id, claim_ts, amount, paid_amt,
    CASE WHEN paid_amt IS NOT NULL AND amount <> 0 THEN
        sign(paid_amt) * sign(amount) * (
            (200 * abs(paid * 10000::HUGEINT)::HUGEINT + abs(billed * 10000::HUGEINT)::HUGEINT)
            // (2 * abs(billed * 10000::HUGEINT)::HUGEINT)
        ) / 100
    END AS reimbursement_ratio,
    turnaround_days, claim_value_bucket,
    CASE WHEN amount >= 50000 THEN '1' ELSE '0' END AS high_value_flag,
    status, ingestion_ts
FROM ${current_claims}
