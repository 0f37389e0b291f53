WITH openings AS (
    SELECT *
    FROM ${provider_rows}
    WINDOW loads AS (PARTITION BY provider_id ORDER BY ingestion_ts)
    QUALIFY row_number() OVER loads = 1
        OR speciality IS DISTINCT FROM lag(speciality) OVER loads
        OR city IS DISTINCT FROM lag(city) OVER loads
        OR state IS DISTINCT FROM lag(state) OVER loads
)
SELECT
    *, year(join_ts)::INT AS join_year, month(join_ts)::INT AS join_month,
    sha256(concat(
        length(provider_id::VARCHAR), ':', provider_id,
        length(ingestion_ts::VARCHAR), ':', ingestion_ts
    )) AS dbt_scd_id,
    ingestion_ts AS dbt_updated_at, ingestion_ts AS dbt_valid_from,
    lead(ingestion_ts) OVER (PARTITION BY provider_id ORDER BY ingestion_ts) AS dbt_valid_to
FROM openings
