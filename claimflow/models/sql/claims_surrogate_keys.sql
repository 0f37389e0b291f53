WITH keyed AS (
    SELECT claim_id, member_id, provider_id, strftime(claim_ts, '%Y%m%d')::INT AS date_key
    FROM ${current_claims}
), loaded AS (
    SELECT claim_id, min(ingestion_ts) AS first_loaded_ts, max(ingestion_ts) AS last_loaded_ts
    FROM claim_loads
    GROUP BY claim_id
)
SELECT
    keyed.*,
    sha256(strlen(claim_id) || ':' || claim_id) AS claim_sk,
    sha256(array_to_string(list_transform(
        [member_id, provider_id, date_key],
        lambda part: coalesce(length(part::VARCHAR) || ':' || part, '-')
    ), '')) AS visit_sk,
    first_loaded_ts, last_loaded_ts
FROM keyed JOIN loaded USING (claim_id)
