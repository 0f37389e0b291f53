SELECT
    claim_month, speciality, count(*) AS claims, count(DISTINCT member_id) AS members,
    count(*) FILTER (amount >= 50000) AS high_value_claims,
    sum(billed)::DOUBLE AS total_amount, sum(paid)::DOUBLE AS total_paid,
    total_paid / nullif(total_amount, 0) AS payment_ratio,
    total_paid / nullif(sum(sum(paid)) OVER (PARTITION BY claim_month), 0) AS paid_share
FROM ${claims_with_speciality}
GROUP BY claim_month, speciality
