WITH settled AS (
    SELECT claim_month, least(date_diff('month', claim_ts, adjudicated_ts), 12) AS lag_months, paid
    FROM ${current_claims}
    WHERE status = 'PAID' AND claim_ts <= adjudicated_ts AND adjudicated_ts < '2025-11-01'
), cells AS (
    SELECT DISTINCT
        claim_month,
        unnest(generate_series(0, least(date_diff('month', claim_month, DATE '2025-10-01'), 12)))
            AS lag_months
    FROM settled
), filled AS (
    SELECT claim_month, lag_months, count(paid) AS claims, coalesce(sum(paid), 0) AS cell_paid
    FROM cells LEFT JOIN settled USING (claim_month, lag_months)
    GROUP BY ALL
)
SELECT
    claim_month, lag_months::INT AS lag_months, claims, cell_paid::DOUBLE AS paid,
    (sum(cell_paid) OVER (PARTITION BY claim_month ORDER BY lag_months))::DOUBLE AS cumulative_paid
FROM filled
