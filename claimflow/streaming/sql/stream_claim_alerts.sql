WITH alerts AS (
    SELECT DISTINCT
        claim_id, ingestion_ts,
        unnest([
            CASE WHEN amount >= 50000 THEN 'HIGH_VALUE' END,
            CASE WHEN amount IS NULL THEN 'MISSING_AMOUNT' END,
            CASE WHEN amount <= 0 THEN 'NON_POSITIVE_AMOUNT' END,
            CASE WHEN paid_amt > amount THEN 'OVERPAID' END
        ]) AS alert,
        member_id, provider_id, amount, paid_amt
    FROM claim_loads
)
SELECT * FROM alerts WHERE alert IS NOT NULL
