WITH triangle AS ${payment_lag_triangle}, factors AS (
    SELECT
        this.lag_months,
        coalesce(sum(next.cumulative_paid) / nullif(round(sum(this.cumulative_paid), 4), 0), 1)
            AS factor
    FROM triangle this
    JOIN triangle next
        ON next.claim_month = this.claim_month AND next.lag_months = this.lag_months + 1
    GROUP BY this.lag_months
), months AS (
    SELECT
        claim_month, max(lag_months) AS last_lag,
        arg_max(cumulative_paid, lag_months) AS paid_to_date
    FROM triangle
    GROUP BY claim_month
), developed AS (
    SELECT *, (
        SELECT coalesce(product(factor), 1) FROM factors WHERE lag_months >= last_lag
    ) AS development_factor
    FROM months
)
SELECT
    *, paid_to_date * development_factor AS ultimate_paid,
    round(ultimate_paid - paid_to_date, 2) AS reserve
FROM developed
