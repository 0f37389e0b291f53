WITH versions AS (
    SELECT
        ingestion_ts, coalesce(amount, 0)::VARCHAR::DECIMAL(18, 4) AS billed,
        status IS NOT DISTINCT FROM 'PENDING' AS is_pending,
        lag(is_pending) OVER loads AS was_pending,
        coalesce(lead(ingestion_ts) OVER loads, 'infinity') AS replaced_ts
    FROM (SELECT DISTINCT * FROM claim_loads)
    WINDOW loads AS (PARTITION BY claim_id ORDER BY ingestion_ts)
), flows AS (
    SELECT
        ingestion_ts AS load_ts,
        count(*) FILTER (is_pending AND was_pending IS NULL) AS received,
        count(*) FILTER (is_pending AND NOT was_pending) AS reopened,
        count(*) FILTER (was_pending AND NOT is_pending) AS resolved
    FROM versions
    GROUP BY ingestion_ts
)
SELECT
    load_ts AS ingestion_ts, count(*) FILTER (versions.ingestion_ts < load_ts) AS opening,
    received, reopened, resolved, count(*) FILTER (replaced_ts > load_ts) AS closing,
    coalesce(sum(billed) FILTER (replaced_ts > load_ts), 0)::DOUBLE AS closing_amount
FROM flows
LEFT JOIN (FROM versions WHERE is_pending) versions
    ON load_ts BETWEEN versions.ingestion_ts AND replaced_ts
GROUP BY load_ts, received, reopened, resolved
