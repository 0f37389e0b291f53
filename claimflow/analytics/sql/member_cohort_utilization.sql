WITH cohorts AS (
    SELECT
        member_id, date_trunc('quarter', join_ts)::DATE AS cohort,
        count(*) OVER (PARTITION BY date_trunc('quarter', join_ts)) AS cohort_members
    FROM ${current_members}
)
SELECT
    cohort, date_diff('quarter', cohort, claim_date)::INT AS quarters_since_join, cohort_members,
    count(DISTINCT member_id) AS active_members, count(*) AS claims,
    sum(paid)::DOUBLE AS total_paid, active_members / cohort_members AS active_share
FROM cohorts JOIN ${current_claims} USING (member_id)
WHERE quarters_since_join >= 0
GROUP BY cohort, quarters_since_join, cohort_members
