WITH seen AS (
    SELECT member_id, provider_id, count(*) AS provider_claims, max(claim_ts) AS last_seen_ts
    FROM ${current_claims}
    WHERE provider_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    member_id, provider_id, (sum(provider_claims) OVER member)::BIGINT AS claims,
    count(*) OVER member AS providers, provider_claims / claims AS provider_share,
    sum(provider_claims * (provider_claims - 1)) OVER member / nullif(claims * (claims - 1), 0)
        AS continuity
FROM seen
WINDOW member AS (PARTITION BY member_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY member_id ORDER BY provider_claims DESC, last_seen_ts DESC, provider_id DESC
)
