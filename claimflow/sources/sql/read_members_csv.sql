SELECT
    fields[1] AS member_id, fields[2] AS member_name,
    CASE WHEN regexp_full_match(fields[3], '[+-]?\d+') THEN try_cast(fields[3] AS INT) END AS age,
    fields[4] AS gender, fields[5] AS state, fields[6] AS join_date
FROM ${csv_records}
WHERE dataset = 'members'
