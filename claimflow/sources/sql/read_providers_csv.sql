SELECT
    fields[1] AS provider_id, fields[2] AS provider_name, fields[3] AS speciality,
    fields[4] AS city, fields[5] AS state, fields[6] AS join_date
FROM ${csv_records}
WHERE dataset = 'providers'
