-- The record that is kept for each claim, with the time at which it landed as ingestion_ts.
WITH kept AS (
    SELECT
        *,
        '^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?$' AS accepted,
        try_cast(regexp_extract(claim_date, accepted) AS TIMESTAMP) AS claim_ts,
        try_cast(regexp_extract(adjudicated_date, accepted) AS TIMESTAMP) AS adjudicated_ts
    FROM ${standardised_claims}
    WHERE identified AND place = 1
)
SELECT
    claim_id, member_id, provider_id, diagnosis, claim_ts, amount, paid_amt, status, adjudicated_ts,
    CASE WHEN amount > 0 THEN paid_amt / amount END AS reimbursement_ratio,
    (adjudicated_ts::DATE - claim_ts::DATE)::INT AS turnaround_days,
    CASE WHEN amount >= 50000 THEN 1 ELSE 0 END AS high_value_flag,
    landed_ts AS ingestion_ts, year(claim_ts)::INT AS year, month(claim_ts)::INT AS month,
    claim_date, adjudicated_date
FROM kept
