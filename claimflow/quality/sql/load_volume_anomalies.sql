WITH calendar AS (
    SELECT unnest(generate_series(min(ingestion_ts::DATE), max(ingestion_ts), INTERVAL 1 DAY))::DATE
        AS load_date
    FROM claim_loads
), days AS (
    SELECT
        load_date, count(ingestion_ts) AS row_count,
        count(DISTINCT (
            claim_id, member_id, provider_id, diagnosis, claim_ts, amount, paid_amt, status,
            adjudicated_ts
        )) FILTER (ingestion_ts IS NOT NULL) AS versions
    FROM calendar LEFT JOIN claim_loads ON ingestion_ts::DATE = load_date
    GROUP BY load_date
)
SELECT
    *,
    median(row_count) OVER (
        PARTITION BY dayofweek(load_date) ORDER BY load_date
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    ) AS usual_rows,
    CASE
        WHEN row_count = 0 THEN 'MISSING'
        WHEN row_count > versions * 1.5 THEN 'DOUBLED'
        WHEN row_count < usual_rows / 2 THEN 'LOW'
        WHEN row_count > usual_rows * 1.5 THEN 'HIGH'
        ELSE 'NORMAL'
    END AS status
FROM days
