WITH settled AS (
    FROM ${current_claims} WHERE status = 'PAID' AND amount > 0
), repeats AS (
    SELECT later.claim_id, max((twin.claim_ts, twin.claim_id))[2] AS previous_claim_id
    FROM settled later JOIN settled twin USING (member_id, provider_id, diagnosis, amount)
    WHERE (twin.claim_ts, twin.claim_id) < (later.claim_ts, later.claim_id)
        AND later.claim_date - twin.claim_date <= 3
    GROUP BY later.claim_id
)
SELECT
    claim_id, provider_id,
    CASE
        WHEN status IN ('DENIED', 'REJECTED') THEN 'PAID_THOUGH_REFUSED'
        WHEN previous_claim_id IS NOT NULL THEN 'PAID_TWICE'
        WHEN paid_amt > amount THEN 'PAID_ABOVE_BILL'
    END AS reason,
    previous_claim_id, amount, paid_amt,
    (paid - if(reason = 'PAID_ABOVE_BILL', greatest(billed, 0), 0))::DOUBLE AS recoverable
FROM ${current_claims} LEFT JOIN repeats USING (claim_id)
WHERE paid_amt > 0 AND reason IS NOT NULL
