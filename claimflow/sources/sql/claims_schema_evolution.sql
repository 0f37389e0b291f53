WITH headers AS (
    SELECT dataset, file_name, list_transform(fields, lambda name: lower(trim(name, ' '))) AS names
    FROM ${file_lines}
    WHERE place = 1
)
SELECT
    file_name,
    fields[list_position(names, 'claim_id')] AS claim_id,
    fields[list_position(names, 'member_id')] AS member_id,
    fields[list_position(names, 'provider_id')] AS provider_id,
    fields[list_position(names, 'diagnosis')] AS diagnosis,
    fields[list_position(names, 'claim_date')] AS claim_date,
    numbers[list_position(names, 'amount')] AS amount,
    numbers[list_position(names, 'paid_amt')] AS paid_amt,
    fields[list_position(names, 'status')] AS status,
    fields[list_position(names, 'adjudicated_date')] AS adjudicated_date,
    fields[list_position(names, 'ingestion_ts')] AS ingestion_ts,
    fields[list_position(names, 'year')] AS year,
    fields[list_position(names, 'month')] AS month,
    fields[list_position(names, 'channel')] AS channel
FROM ${csv_records} JOIN headers USING (dataset, file_name)
WHERE dataset = 'claims'
