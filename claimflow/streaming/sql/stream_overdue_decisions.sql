WITH first_pending AS (
    SELECT claim_id, provider_id, ingestion_ts AS pending_ts
    FROM claim_loads
    WHERE status = 'PENDING'
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingestion_ts) = 1
), waits AS (
    SELECT *, (
        SELECT min(ingestion_ts)
        FROM claim_loads
        WHERE claim_id = first_pending.claim_id AND ingestion_ts > pending_ts
            AND status IN ('PAID', 'DENIED', 'REJECTED')
    ) AS decided_ts, (SELECT max(ingestion_ts) FROM claim_loads) AS clock
    FROM first_pending
)
SELECT * EXCLUDE (clock), (coalesce(decided_ts, clock)::DATE - pending_ts::DATE)::INT AS days_waited
FROM waits
WHERE days_waited > 15
