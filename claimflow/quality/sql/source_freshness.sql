WITH names (table_name) AS (
    SELECT unnest(['claim_loads', 'member_loads', 'provider_loads'])
), stamps (table_name, ingestion_ts) AS (
    SELECT 'claim_loads', ingestion_ts FROM claim_loads
    UNION ALL SELECT 'member_loads', ingestion_ts FROM member_loads
    UNION ALL SELECT 'provider_loads', ingestion_ts FROM provider_loads
), loads AS (
    SELECT
        table_name, ingestion_ts, count(*) AS load_rows,
        ingestion_ts - lag(ingestion_ts) OVER (PARTITION BY table_name ORDER BY ingestion_ts) AS gap
    FROM stamps
    WHERE ingestion_ts <= '2025-11-01 12:00:00'
    GROUP BY table_name, ingestion_ts
)
SELECT
    table_name, count(ingestion_ts) AS loads, max(ingestion_ts) AS last_load_ts,
    coalesce(arg_max(load_rows, ingestion_ts), 0) AS last_load_rows,
    epoch(TIMESTAMP '2025-11-01 12:00:00' - last_load_ts) / 3600 AS age_hours,
    max(epoch(gap)) / 3600 AS longest_gap_hours,
    if(age_hours <= 24, 'FRESH', 'STALE') AS status
FROM names LEFT JOIN loads USING (table_name)
GROUP BY table_name
