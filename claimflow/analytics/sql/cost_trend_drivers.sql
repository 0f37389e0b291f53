WITH dated AS (
    SELECT
        diagnosis, paid,
        claim_ts >= '2024-05-01' AND claim_ts < '2024-11-01' AS is_base,
        claim_ts >= '2025-05-01' AND claim_ts < '2025-11-01' AS is_current
    FROM ${current_claims}
), periods AS (
    SELECT
        diagnosis,
        count(*) FILTER (is_base) AS base_claims, sum(if(is_base, paid, 0))::DOUBLE AS base_paid,
        count(*) FILTER (is_current) AS current_claims,
        sum(if(is_current, paid, 0))::DOUBLE AS current_paid
    FROM dated
    WHERE is_base OR is_current
    GROUP BY diagnosis
), compared AS (
    SELECT
        *,
        base_paid * coalesce(sum(current_claims) OVER () / nullif(sum(base_claims) OVER (), 0), 0)
            AS grown,
        if(base_claims = 0, current_paid, current_claims * (base_paid / base_claims)) AS repriced
    FROM periods
)
SELECT
    * EXCLUDE (grown, repriced), grown - base_paid AS volume_effect, repriced - grown AS mix_effect,
    current_paid - repriced AS price_effect
FROM compared
