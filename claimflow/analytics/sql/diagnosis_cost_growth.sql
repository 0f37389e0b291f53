WITH months AS (
    SELECT diagnosis, claim_month, count(*) AS claims, sum(paid)::DOUBLE AS total_paid
    FROM ${current_claims}
    WHERE claim_ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*, last_month.total_paid AS prior_month_paid, last_year.total_paid AS prior_year_paid,
    this.total_paid / nullif(last_month.total_paid, 0) AS month_ratio,
    this.total_paid / nullif(last_year.total_paid, 0) AS year_ratio
FROM months this
LEFT JOIN months last_month
    ON last_month.diagnosis IS NOT DISTINCT FROM this.diagnosis
    AND last_month.claim_month = this.claim_month - INTERVAL 1 MONTH
LEFT JOIN months last_year
    ON last_year.diagnosis IS NOT DISTINCT FROM this.diagnosis
    AND last_year.claim_month = this.claim_month - INTERVAL 1 YEAR
