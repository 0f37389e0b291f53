SELECT
    state,
    (row_number() OVER (PARTITION BY state ORDER BY sum(paid) DESC, diagnosis))::INT AS cost_rank,
    diagnosis, count(*) AS claims, sum(paid)::DOUBLE AS total_paid,
    total_paid / nullif(sum(sum(paid)) OVER (PARTITION BY state), 0) AS paid_share
FROM ${claims_with_state}
WHERE diagnosis IS NOT NULL
GROUP BY state, diagnosis
QUALIFY cost_rank <= 5
