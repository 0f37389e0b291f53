SELECT
    claim_id, lag(claim_id) OVER twins AS previous_claim_id, member_id, provider_id, amount,
    (claim_date - lag(claim_date) OVER twins)::INT AS days_apart,
    coalesce(status = 'PAID' AND lag(status) OVER twins = 'PAID', false) AS paid_twice
FROM ${current_claims}
WHERE provider_id IS NOT NULL AND diagnosis IS NOT NULL AND claim_ts IS NOT NULL AND amount > 0
WINDOW twins AS (PARTITION BY member_id, provider_id, diagnosis, amount ORDER BY claim_ts, claim_id)
QUALIFY days_apart <= 3
