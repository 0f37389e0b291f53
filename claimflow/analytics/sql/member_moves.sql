-- How often a member's next claim, at most 30 days later, came from another provider.
WITH steps AS (
    SELECT
        provider_id AS source, lead(provider_id) OVER visits AS target,
        lead(claim_date) OVER visits - claim_date AS days
    FROM ${current_claims}
    WHERE provider_id IS NOT NULL AND claim_ts IS NOT NULL
    WINDOW visits AS (PARTITION BY member_id ORDER BY claim_ts, claim_id)
)
SELECT source, target, count(*) AS weight
FROM steps
WHERE source <> target AND days <= 30
GROUP BY ALL
