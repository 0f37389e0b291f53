SELECT
    try_cast(regexp_extract(member_id, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS member_id,
    array_to_string(list_transform(
        string_split(trim(nullif(member_name, ''), ' '), ' '),
        lambda word: upper(word[1]) || lower(word[2:])
    ), ' ') AS member_name,
    age,
    upper(trim(nullif(gender, ''), ' ')) AS gender,
    upper(trim(nullif(state, ''), ' ')) AS state,
    nullif(join_date, '') AS join_date,
    try_cast(regexp_extract(join_date, '^\d{4}-\d\d-\d\d$') AS TIMESTAMP) AS join_ts,
    TIMESTAMP '2025-11-08 06:00:00' AS ingestion_ts,
    year(join_ts)::INT AS join_year, month(join_ts)::INT AS join_month
FROM raw_members
