SELECT
    provider_id,
    CASE
        WHEN age > 90 THEN '91+'
        WHEN age > 30 THEN '31-90'
        WHEN age > 15 THEN '16-30'
        WHEN age >= 0 THEN '0-15'
        ELSE 'UNKNOWN'
    END AS age_band,
    count(*) AS claims, sum(billed - paid)::DOUBLE AS outstanding,
    (max(age) FILTER (age >= 0))::INT AS oldest_days
FROM (SELECT *, DATE '2025-11-01' - claim_date AS age FROM ${current_claims})
WHERE status = 'PENDING'
GROUP BY provider_id, age_band
