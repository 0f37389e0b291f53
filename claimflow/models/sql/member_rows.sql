-- One row per member and load: the greatest, column by column.
SELECT *
FROM member_loads
WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY member_id, ingestion_ts
    ORDER BY member_name DESC, age DESC, gender DESC, state DESC, join_ts DESC
) = 1
