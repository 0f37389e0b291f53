-- The claim records of the CSV files, by position, with the time at which each landed.
SELECT
    fields[1] AS claim_id, fields[2] AS member_id, fields[3] AS provider_id, fields[4] AS diagnosis,
    fields[5] AS claim_date, numbers[6] AS amount, numbers[7] AS paid_amt, fields[8] AS status,
    fields[9] AS adjudicated_date, landed_ts
FROM ${csv_records}
WHERE dataset = 'claims'
