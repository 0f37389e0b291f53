WITH orphans (column_name, orphan_id, billed) AS (
    SELECT 'member_id', member_id, billed
    FROM ${current_claims} ANTI JOIN member_loads USING (member_id)
    UNION ALL
    SELECT 'provider_id', provider_id, billed
    FROM ${current_claims} ANTI JOIN ${listed_providers} USING (provider_id)
)
SELECT column_name, orphan_id, count(*) AS claims, sum(billed)::DOUBLE AS total_amount
FROM orphans
WHERE orphan_id IS NOT NULL
GROUP BY ALL
