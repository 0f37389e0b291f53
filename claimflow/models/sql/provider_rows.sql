-- One row per provider and load: the greatest, column by column.
SELECT *
FROM provider_loads
WHERE provider_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY provider_id, ingestion_ts
    ORDER BY provider_name DESC, speciality DESC, city DESC, state DESC, join_ts DESC
) = 1
