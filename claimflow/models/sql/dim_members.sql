SELECT
    member_id, member_name, age, state, dbt_valid_from, dbt_valid_to,
    if(dbt_valid_to IS NULL, 'Y', 'N') AS is_current
FROM ${members_snapshot}
