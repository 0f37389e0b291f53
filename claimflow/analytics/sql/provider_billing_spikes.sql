WITH months AS (
    SELECT
        provider_id, claim_month, count(*) AS claims, sum(billed)::DOUBLE AS total_amount,
        least(date_diff('month', min(claim_month) OVER (PARTITION BY provider_id), claim_month), 6)
            AS months_seen
    FROM ${current_claims}
    WHERE provider_id IS NOT NULL AND claim_ts IS NOT NULL
    GROUP BY provider_id, claim_month
), compared AS (
    SELECT * EXCLUDE (months_seen), (
        SELECT coalesce(sum(claims), 0)
        FROM months earlier
        WHERE earlier.provider_id = months.provider_id
            AND date_diff('month', earlier.claim_month, months.claim_month) BETWEEN 1 AND 6
    ) / months_seen AS usual_claims
    FROM months
    WHERE months_seen >= 3
)
SELECT *, 2 * (sqrt(claims) - sqrt(usual_claims)) AS deviations
FROM compared
WHERE claims >= 2 * usual_claims AND deviations >= 4
