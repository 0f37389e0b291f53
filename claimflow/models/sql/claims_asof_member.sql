SELECT claim_id, c.member_id, claim_ts, paid_amt, age, state, dbt_valid_from
FROM ${current_claims} c
LEFT JOIN ${dim_members} m
    ON m.member_id = c.member_id
    AND claim_ts >= dbt_valid_from AND claim_ts < coalesce(dbt_valid_to, 'infinity')
