WITH patients AS (
    SELECT provider_id, member_id, count(*) OVER (PARTITION BY provider_id) AS members
    FROM ${current_claims}
    GROUP BY provider_id, member_id
)
SELECT
    a.provider_id AS provider_id_a, b.provider_id AS provider_id_b, count(*) AS shared_members,
    a.members AS members_a, b.members AS members_b,
    count(*) / (a.members + b.members - count(*)) AS overlap
FROM patients a JOIN patients b USING (member_id)
WHERE a.provider_id < b.provider_id
GROUP BY a.provider_id, b.provider_id, a.members, b.members
HAVING count(*) >= 3
