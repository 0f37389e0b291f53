-- The claim count and mean turnaround of every provider id that claims use.
SELECT provider_id, count(*) AS claims, avg(turnaround_days) AS avg_turnaround_days
FROM ${current_claims}
WHERE provider_id IS NOT NULL
GROUP BY provider_id
