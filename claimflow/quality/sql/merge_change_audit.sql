WITH versions AS (
    SELECT
        claim_id, ingestion_ts, count(*) AS copies, coalesce(paid_amt, 0)::DECIMAL(18, 4) AS paid,
        row(member_id, provider_id, diagnosis, claim_ts, amount, paid_amt, status, adjudicated_ts)
            AS content
    FROM claim_loads
    GROUP BY ALL
), steps AS (
    SELECT
        ingestion_ts, copies, row_number() OVER loads = 1 AS is_first,
        content IS DISTINCT FROM lag(content) OVER loads AS differs,
        paid - lag(paid, 1, 0) OVER loads AS paid_change
    FROM versions
    WINDOW loads AS (PARTITION BY claim_id ORDER BY ingestion_ts)
)
SELECT
    ingestion_ts, sum(copies)::BIGINT AS rows_received, count(*) FILTER (is_first) AS inserted,
    count(*) FILTER (differs AND NOT is_first) AS updated,
    count(*) FILTER (NOT differs) AS unchanged,
    (sum(inserted) OVER (ORDER BY ingestion_ts))::BIGINT AS fact_rows_after,
    sum(paid_change)::DOUBLE AS paid_change
FROM steps
GROUP BY ingestion_ts
