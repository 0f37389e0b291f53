WITH placed AS (
    SELECT *, (ingestion_ts::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start
    FROM claim_loads
)
SELECT
    window_start, window_start + INTERVAL 7 DAY AS window_end, count(*) AS row_count,
    coalesce(sum(amount), 0) AS total_amount,
    count(*) FILTER (ingestion_ts::DATE - claim_ts::DATE > 30) AS late_rows,
    count(*) FILTER (provider_id IS NULL OR claim_ts IS NULL OR amount IS NULL OR status IS NULL)
        AS incomplete_rows
FROM placed
GROUP BY window_start
