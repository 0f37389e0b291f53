WITH gaps AS (
    SELECT *, claim_date - lag(claim_date) OVER visits AS gap
    FROM ${current_claims}
    WHERE claim_ts IS NOT NULL AND diagnosis IS NOT NULL
    WINDOW visits AS (PARTITION BY member_id, diagnosis ORDER BY claim_date)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER visits AS episode
    FROM gaps
    WINDOW visits AS (PARTITION BY member_id, diagnosis ORDER BY claim_date)
)
SELECT
    member_id, diagnosis, min(claim_date) AS start_date, max(claim_date) AS end_date,
    count(*) AS claims, count(DISTINCT provider_id) AS providers,
    sum(billed)::DOUBLE AS total_amount, sum(paid)::DOUBLE AS total_paid
FROM numbered
GROUP BY member_id, diagnosis, episode
