SELECT claim_id, c.provider_id, claim_ts, paid_amt, speciality, city, state, dbt_valid_from
FROM ${current_claims} c
LEFT JOIN ${providers_snapshot} p
    ON p.provider_id = c.provider_id
    AND claim_ts >= dbt_valid_from AND claim_ts < coalesce(dbt_valid_to, 'infinity')
