-- Each claim's latest row, with its money as exact decimals (0 for null) and its usual derivations.
SELECT
    *,
    coalesce(amount, 0)::VARCHAR::DECIMAL(18, 4) AS billed,
    coalesce(paid_amt, 0)::VARCHAR::DECIMAL(18, 4) AS paid,
    claim_ts::DATE AS claim_date,
    date_trunc('month', claim_ts)::DATE AS claim_month,
    (adjudicated_ts::DATE - claim_ts::DATE)::INT AS turnaround_days,
    CASE WHEN amount >= 50000 THEN 'HIGH' ELSE 'NORMAL' END AS claim_value_bucket
FROM claim_loads
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingestion_ts DESC) = 1
