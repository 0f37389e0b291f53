-- Each claim is set against a grid of its member or provider and every extract.
WITH listings AS (
    SELECT 'MEMBER' AS party, member_id AS id, ingestion_ts FROM member_loads
    UNION SELECT 'PROVIDER', provider_id, ingestion_ts FROM provider_loads
), ids AS (
    SELECT 'MEMBER' AS party, member_id AS id, join_ts FROM ${current_members}
    UNION ALL SELECT 'PROVIDER', provider_id, join_ts FROM ${current_providers}
), notices AS (
    SELECT party, id, end_ts
    FROM (
        SELECT 'MEMBER' AS party, member_id AS id, end_ts, ingestion_ts FROM member_terminations
        UNION ALL SELECT 'PROVIDER', provider_id, end_ts, ingestion_ts FROM provider_terminations
    )
    QUALIFY row_number() OVER (PARTITION BY party, id ORDER BY ingestion_ts DESC, end_ts DESC) = 1
), grid AS (
    SELECT
        party, id, ingestion_ts, listings.id IS NOT NULL AS is_listed,
        lag(listings.id IS NOT NULL) OVER extracts AS was_listed,
        count(listings.id) OVER extracts AS times_listed
    FROM ids
    JOIN (SELECT DISTINCT party, ingestion_ts FROM listings) USING (party)
    LEFT JOIN listings USING (party, id, ingestion_ts)
    WINDOW extracts AS (PARTITION BY party, id ORDER BY ingestion_ts)
), claims AS (
    SELECT
        claim_id, member_id, provider_id, claim_ts, paid_amt, party, id,
        max(ingestion_ts) FILTER (
            is_listed AND NOT was_listed AND times_listed > 1 AND ingestion_ts <= claim_ts
        ) AS last_return
    FROM (
        SELECT
            * EXCLUDE (ingestion_ts), unnest(['MEMBER', 'PROVIDER']) AS party,
            unnest([member_id, provider_id]) AS id
        FROM ${current_claims}
    )
    JOIN grid USING (party, id)
    GROUP BY ALL
), covers AS (
    SELECT
        claim_id, member_id, provider_id, claim_ts, paid_amt, party,
        greatest(join_ts, last_return) AS covered_from,
        least(min(end_ts), min(ingestion_ts) FILTER (
            was_listed AND NOT is_listed AND (last_return IS NULL OR ingestion_ts > last_return)
        )) AS covered_until
    FROM claims JOIN ids USING (party, id) JOIN grid USING (party, id)
    LEFT JOIN notices USING (party, id)
    GROUP BY ALL
)
SELECT *, if(claim_ts < covered_from, 'NOT_YET_COVERED', 'NO_LONGER_COVERED') AS problem
FROM covers
WHERE claim_ts < covered_from OR claim_ts >= covered_until
