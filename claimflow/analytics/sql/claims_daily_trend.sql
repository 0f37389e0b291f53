WITH claims AS ${current_claims}, days AS (
    SELECT unnest(generate_series(min(claim_date), max(claim_date), INTERVAL 1 DAY))::DATE AS day
    FROM claims
), daily AS (
    SELECT day, count(claim_id) AS claims, coalesce(sum(paid), 0) AS paid
    FROM days LEFT JOIN claims ON claim_date = day
    GROUP BY day
)
SELECT
    day AS claim_date, claims, paid::DOUBLE AS total_paid,
    avg(claims) OVER (ORDER BY day ROWS 6 PRECEDING) AS claims_avg_7d,
    (sum(paid) OVER (ORDER BY day ROWS 27 PRECEDING))::DOUBLE AS paid_28d,
    (SELECT count(DISTINCT member_id) FROM claims c WHERE c.claim_date BETWEEN day - 27 AND day)
        AS active_members_28d,
    (sum(paid) OVER (PARTITION BY year(day) ORDER BY day))::DOUBLE AS paid_ytd
FROM daily
