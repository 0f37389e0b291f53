SELECT
    claim_id, c.member_id, c.provider_id, diagnosis, claim_ts, amount, paid_amt, status,
    member_name, age, gender, m.state AS member_state,
    provider_name, speciality, city, p.state AS provider_state,
    m.member_id IS NOT NULL AS member_found, p.provider_id IS NOT NULL AS provider_found
FROM ${current_claims} c
LEFT JOIN ${current_members} m ON m.member_id = c.member_id
LEFT JOIN ${current_providers} p ON p.provider_id = c.provider_id
