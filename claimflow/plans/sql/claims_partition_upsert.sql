WITH stored AS (
    SELECT claim_id, date_trunc('month', claim_ts)::DATE AS stored_month
    FROM claim_loads
    WHERE ingestion_ts < '2025-10-25'
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingestion_ts DESC) = 1
), merged AS (
    SELECT *, ingestion_ts >= '2025-10-25' AS in_batch FROM ${current_claims}
), both_states (claim_month, is_after, moved, in_batch, billed) AS (
    SELECT stored_month, false, stored_month IS DISTINCT FROM claim_month, in_batch, 0
    FROM stored JOIN merged USING (claim_id)
    UNION ALL
    SELECT claim_month, true, false, in_batch, billed FROM merged
)
SELECT
    year(claim_month)::INT AS year, month(claim_month)::INT AS month,
    count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
    count(*) FILTER (moved) AS moved_out, bool_or(in_batch) AS touched,
    sum(billed)::DOUBLE AS total_amount
FROM both_states
GROUP BY claim_month
