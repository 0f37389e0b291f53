SELECT
    grouping(year, state, status, claim_value_bucket)::INT AS rolled_up,
    year, state, status, claim_value_bucket, count(*) AS claims,
    count(DISTINCT member_id) AS members,
    sum(billed)::DOUBLE AS total_amount, sum(paid)::DOUBLE AS total_paid,
    total_paid / nullif(total_amount, 0) AS payment_ratio
FROM (SELECT *, year(claim_ts)::INT AS year FROM ${claims_with_state})
GROUP BY CUBE (year, state, status, claim_value_bucket)
HAVING count(*) > 0
