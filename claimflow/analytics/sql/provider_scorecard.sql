WITH figures AS (
    SELECT
        provider_id, speciality, count(claim_id) AS claims, count(DISTINCT member_id) AS members,
        coalesce(sum(paid), 0) AS paid, avg(turnaround_days) AS avg_turnaround_days,
        count(*) FILTER (status IN ('DENIED', 'REJECTED')) AS refused,
        count(*) FILTER (status IN ('PAID', 'DENIED', 'REJECTED')) AS decided
    FROM ${current_providers} LEFT JOIN ${current_claims} USING (provider_id)
    GROUP BY provider_id, speciality
)
SELECT
    provider_id, speciality, claims, members, paid::DOUBLE AS total_paid,
    refused / nullif(decided, 0) AS refusal_rate,
    sum(refused) OVER peers / nullif(sum(decided) OVER peers, 0) AS peer_refusal_rate,
    avg_turnaround_days, rank() OVER (PARTITION BY speciality ORDER BY paid DESC) AS paid_rank
FROM figures
WINDOW peers AS (PARTITION BY speciality)
