WITH openings AS (
    SELECT *
    FROM ${member_rows}
    WINDOW loads AS (PARTITION BY member_id ORDER BY ingestion_ts)
    QUALIFY row_number() OVER loads = 1
        OR state IS DISTINCT FROM lag(state) OVER loads
        OR age IS DISTINCT FROM lag(age) OVER loads
)
SELECT
    *, year(join_ts)::INT AS join_year, month(join_ts)::INT AS join_month,
    sha256(concat(
        length(member_id::VARCHAR), ':', member_id, length(ingestion_ts::VARCHAR), ':', ingestion_ts
    )) AS dbt_scd_id,
    ingestion_ts AS dbt_updated_at, ingestion_ts AS dbt_valid_from,
    lead(ingestion_ts) OVER (PARTITION BY member_id ORDER BY ingestion_ts) AS dbt_valid_to
FROM openings
