WITH claims AS (
    SELECT
        *,
        claim_date - lag(claim_date) OVER (PARTITION BY member_id ORDER BY claim_date) AS gap,
        count(*) OVER (PARTITION BY member_id, diagnosis) AS uses
    FROM ${current_claims}
)
SELECT
    member_id, count(claim_id) AS claims, count(DISTINCT claim_date) AS visit_days,
    count(DISTINCT provider_id) AS providers,
    coalesce(sum(billed), 0)::DOUBLE AS total_amount, coalesce(sum(paid), 0)::DOUBLE AS total_paid,
    max(claim_date) AS last_claim_date, nullif(max(gap), 0)::INT AS longest_gap_days,
    first(diagnosis ORDER BY uses DESC, diagnosis) FILTER (diagnosis IS NOT NULL) AS main_diagnosis
FROM ${current_members} LEFT JOIN claims USING (member_id)
GROUP BY member_id
