WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(ingestion_ts)), max(ingestion_ts), INTERVAL 1 MONTH
    ))::DATE AS roster_month
    FROM member_loads
), loads AS (
    SELECT roster_month, (
        SELECT max(ingestion_ts) FROM member_loads
        WHERE member_loads.ingestion_ts < roster_month + INTERVAL 1 MONTH
    ) AS ingestion_ts
    FROM months
)
SELECT
    roster_month, state,
    CASE
        WHEN age BETWEEN 0 AND 17 THEN '0-17'
        WHEN age BETWEEN 18 AND 44 THEN '18-44'
        WHEN age BETWEEN 45 AND 64 THEN '45-64'
        WHEN age BETWEEN 65 AND 120 THEN '65-120'
        ELSE 'UNKNOWN'
    END AS age_band,
    count(DISTINCT m.member_id) AS members, count(claim_id) AS claims,
    coalesce(sum(paid), 0)::DOUBLE AS total_paid,
    total_paid / members AS paid_per_member, 1000 * claims / members AS claims_per_1000
FROM loads
JOIN ${member_rows} m USING (ingestion_ts)
LEFT JOIN ${current_claims} c ON c.member_id = m.member_id AND claim_month = roster_month
GROUP BY roster_month, state, age_band
