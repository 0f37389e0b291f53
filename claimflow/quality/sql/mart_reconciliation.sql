WITH models (model, row_count, total_claims, total_amount, total_paid) AS (
    SELECT 'fct_claims', count(*), count(*), coalesce(sum(amount), 0), coalesce(sum(paid_amt), 0)
    FROM ${fct_claims_full_refresh}
    UNION ALL
    SELECT
        'fct_member_claims_daily', count(*), coalesce(sum(total_claims), 0)::BIGINT,
        coalesce(sum(total_claimed_amount), 0), coalesce(sum(total_paid_amount), 0)
    FROM ${fct_member_claims_daily}
    UNION ALL
    SELECT 'dim_providers', count(*), coalesce(sum(total_claims), 0)::BIGINT, NULL, NULL
    FROM ${dim_providers}
), beside_fact AS (
    SELECT *, (SELECT models FROM models WHERE model = 'fct_claims') AS fact FROM models
)
SELECT
    * EXCLUDE (fact),
    total_claims - fact.total_claims AS claims_gap,
    claims_gap = 0
        AND coalesce(abs(total_amount - fact.total_amount), 0) < 0.005
        AND coalesce(abs(total_paid - fact.total_paid), 0) < 0.005 AS reconciled
FROM beside_fact
