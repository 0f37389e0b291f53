WITH reported AS (
    SELECT claim_id, date_trunc('month', claim_ts)::DATE AS old_month, paid_amt AS old_paid
    FROM claim_loads
    WHERE ingestion_ts < '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingestion_ts DESC) = 1
), claims AS (
    SELECT
        *, reported.claim_id IS NULL AS late,
        NOT late AND old_month IS DISTINCT FROM claim_month AS moved
    FROM ${current_claims} LEFT JOIN reported USING (claim_id)
), views (claim_month, is_current, paid, late, moved) AS (
    SELECT claim_month, true, paid_amt, late, moved FROM claims
    UNION ALL
    SELECT old_month, false, old_paid, late, moved FROM claims WHERE NOT late
)
SELECT
    claim_month,
    count(*) FILTER (NOT is_current) AS reported_claims,
    coalesce(sum(paid) FILTER (NOT is_current), 0) AS reported_paid,
    count(*) FILTER (is_current) AS current_claims,
    coalesce(sum(paid) FILTER (is_current), 0) AS current_paid,
    count(*) FILTER (late) AS late_claims,
    count(*) FILTER (moved AND is_current) AS moved_in,
    count(*) FILTER (moved AND NOT is_current) AS moved_out
FROM views
GROUP BY claim_month
