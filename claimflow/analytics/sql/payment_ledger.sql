-- At each load of a claim, every provider that it ever had holds either all of its money or none.
WITH balances AS (
    SELECT DISTINCT
        claim_id, ingestion_ts AS posted_ts, payees.provider_id,
        if(loads.provider_id IS NOT DISTINCT FROM payees.provider_id, coalesce(paid_amt, 0), 0)
            ::VARCHAR::DECIMAL(18, 4) AS held
    FROM claim_loads loads
    JOIN (SELECT DISTINCT claim_id, provider_id FROM claim_loads) payees USING (claim_id)
), steps AS (
    SELECT
        *, lag(held, 1, 0) OVER (PARTITION BY claim_id, provider_id ORDER BY posted_ts) AS earlier
    FROM balances
)
SELECT
    claim_id, posted_ts, provider_id,
    CASE WHEN earlier = 0 THEN 'PAYMENT' WHEN held = 0 THEN 'REVERSAL' ELSE 'ADJUSTMENT' END
        AS entry_type,
    (held - earlier)::DOUBLE AS posted, held::DOUBLE AS balance
FROM steps
WHERE held <> earlier
