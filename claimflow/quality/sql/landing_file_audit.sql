WITH declared (dataset, names) AS (
    VALUES
        ('claims', ['claim_id', 'member_id', 'provider_id', 'diagnosis', 'claim_date', 'amount',
            'paid_amt', 'status', 'adjudicated_date']),
        ('members', ['member_id', 'member_name', 'age', 'gender', 'state', 'join_date']),
        ('providers', ['provider_id', 'provider_name', 'speciality', 'city', 'state', 'join_date'])
), files AS (
    SELECT dataset, file_name, count(*) FILTER (trim(line, ' ') = '') AS blank_lines
    FROM landing_lines
    GROUP BY ALL
), headers AS (
    SELECT
        dataset, file_name, line AS header,
        list_transform(fields, lambda name: lower(trim(name, ' '))) AS header_names
    FROM ${file_lines}
    WHERE place = 1
), records AS (
    SELECT dataset, file_name, len(fields) AS width FROM ${file_lines} WHERE place > 1
)
SELECT
    dataset, file_name, suffix(file_name, '.csv') AS picked_up, header,
    coalesce(header_names[:len(names)] = names, false) AS header_matches,
    count(width) AS records,
    count(*) FILTER (width < len(header_names)) AS short_records,
    count(*) FILTER (width > len(header_names)) AS long_records,
    blank_lines
FROM files
LEFT JOIN headers USING (dataset, file_name)
LEFT JOIN records USING (dataset, file_name)
LEFT JOIN declared USING (dataset)
GROUP BY ALL
