WITH months AS (
    SELECT DISTINCT
        provider_id, claim_month, count(*) OVER recent AS claims_3m,
        avg(turnaround_days) OVER recent AS avg_turnaround_3m
    FROM ${current_claims}
    WHERE provider_id IS NOT NULL AND turnaround_days IS NOT NULL
    WINDOW recent AS (
        PARTITION BY provider_id ORDER BY claim_month RANGE INTERVAL 2 MONTH PRECEDING
    )
), flagged AS (
    SELECT *, if(avg_turnaround_3m > 15, 'HIGH_RISK', 'LOW_RISK') AS provider_risk_flag FROM months
)
SELECT *, coalesce(provider_risk_flag <> lag(provider_risk_flag) OVER months, false) AS flag_changed
FROM flagged
WINDOW months AS (PARTITION BY provider_id ORDER BY claim_month)
