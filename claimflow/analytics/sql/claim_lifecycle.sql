WITH versions AS (
    SELECT
        *,
        last(status IGNORE NULLS) OVER earlier AS previous_status,
        bool_or(status IN ('PAID', 'DENIED', 'REJECTED')) OVER earlier AS was_decided,
        bool_or(status IN ('DENIED', 'REJECTED')) OVER earlier AS was_refused
    FROM (SELECT DISTINCT * FROM claim_loads)
    WINDOW earlier AS (
        PARTITION BY claim_id ORDER BY ingestion_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    claim_id, count(*) AS versions, min(ingestion_ts) AS first_loaded_ts,
    (first_loaded_ts::DATE - last(claim_ts ORDER BY ingestion_ts)::DATE)::INT AS filing_lag_days,
    coalesce(
        string_agg(status, '>' ORDER BY ingestion_ts)
            FILTER (status IS DISTINCT FROM previous_status),
        ''
    ) AS status_path,
    min(ingestion_ts) FILTER (status IN ('PAID', 'DENIED', 'REJECTED')) AS first_decided_ts,
    count(*) FILTER (status = 'PENDING' AND was_decided) > 0 AS reopened,
    count(*) FILTER (status = 'PAID' AND was_refused) > 0 AS overturned
FROM versions
GROUP BY claim_id
