WITH cells AS (
    SELECT
        speciality, date_trunc('quarter', claim_ts)::DATE AS claim_quarter, count(*) AS claims,
        list(turnaround_days ORDER BY turnaround_days) AS days,
        avg((turnaround_days > 15)::INT) AS slow_share
    FROM ${claims_with_speciality}
    WHERE turnaround_days >= 0
    GROUP BY ALL
)
SELECT
    speciality, claim_quarter, claims,
    days[(50 * claims + 99) // 100] AS p50_days,
    days[(90 * claims + 99) // 100] AS p90_days,
    days[(99 * claims + 99) // 100] AS p99_days,
    days[claims] AS max_days, slow_share
FROM cells
