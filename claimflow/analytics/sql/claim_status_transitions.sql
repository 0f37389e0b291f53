WITH stays AS (
    SELECT *
    FROM (SELECT DISTINCT claim_id, ingestion_ts, status FROM claim_loads WHERE status IS NOT NULL)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY claim_id ORDER BY ingestion_ts)
), moves AS (
    SELECT
        claim_id, status AS from_status, lead(status) OVER loads AS to_status,
        lead(ingestion_ts::DATE) OVER loads - ingestion_ts::DATE AS days
    FROM stays
    WINDOW loads AS (PARTITION BY claim_id ORDER BY ingestion_ts)
)
SELECT
    from_status, to_status, count(*) AS transitions, count(DISTINCT claim_id) AS claims,
    avg(days) AS avg_days, max(days)::INT AS max_days
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
