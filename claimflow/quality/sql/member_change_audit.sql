WITH attributes AS (
    SELECT
        member_id, ingestion_ts,
        unnest(['member_name', 'age', 'gender', 'state']) AS attribute,
        unnest([member_name, age::VARCHAR, gender, state]) AS value
    FROM ${member_rows}
)
SELECT
    member_id, ingestion_ts AS changed_ts, attribute, lag(value) OVER loads AS old_value,
    value AS new_value, lag(ingestion_ts) OVER loads AS previous_ts
FROM attributes
WINDOW loads AS (PARTITION BY member_id, attribute ORDER BY ingestion_ts)
QUALIFY previous_ts IS NOT NULL AND old_value IS DISTINCT FROM new_value
