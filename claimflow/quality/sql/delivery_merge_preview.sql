WITH compared AS (
    SELECT
        if(old.claim_id IS NULL, NULL, concat_ws(
            ',',
            if(new.member_id IS DISTINCT FROM old.member_id, 'member_id', NULL),
            if(new.provider_id IS DISTINCT FROM old.provider_id, 'provider_id', NULL),
            if(new.diagnosis IS DISTINCT FROM old.diagnosis, 'diagnosis', NULL),
            if(new.claim_ts IS DISTINCT FROM old.claim_ts, 'claim_ts', NULL),
            if(new.amount IS DISTINCT FROM old.amount, 'amount', NULL),
            if(new.paid_amt IS DISTINCT FROM old.paid_amt, 'paid_amt', NULL),
            if(new.status IS DISTINCT FROM old.status, 'status', NULL),
            if(new.adjudicated_ts IS DISTINCT FROM old.adjudicated_ts, 'adjudicated_ts', NULL)
        )) AS changed_columns,
        coalesce(new.amount, 0)::VARCHAR::DECIMAL(18, 4) - coalesce(old.billed, 0) AS billed,
        coalesce(new.paid_amt, 0)::VARCHAR::DECIMAL(18, 4) - coalesce(old.paid, 0) AS paid
    FROM ${clean_claims} new LEFT JOIN ${current_claims} old ON new.claim_id = old.claim_id
)
SELECT
    CASE
        WHEN changed_columns IS NULL THEN 'INSERT'
        WHEN changed_columns = '' THEN 'UNCHANGED'
        ELSE 'UPDATE'
    END AS effect,
    changed_columns, count(*) AS claims, sum(billed)::DOUBLE AS amount_change,
    sum(paid)::DOUBLE AS paid_change
FROM compared
GROUP BY changed_columns
