-- Every raw claim record with clean fields, and its place among the identified ones of its claim.
WITH records AS (
    SELECT
        trim(nullif(claim_id, ''), ' ') AS claim_id,
        try_cast(regexp_extract(member_id, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS member_id,
        try_cast(regexp_extract(provider_id, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS provider_id,
        upper(trim(nullif(diagnosis, ''), ' ')) AS diagnosis,
        nullif(claim_date, '') AS claim_date,
        round(amount::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS amount,
        round(paid_amt::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS paid_amt,
        upper(trim(nullif(status, ''), ' ')) AS status,
        nullif(adjudicated_date, '') AS adjudicated_date,
        landed_ts,
        raw_claims.member_id AS raw_member_id
    FROM raw_claims
)
SELECT
    *,
    claim_id IS NOT NULL AND member_id IS NOT NULL AS identified,
    row_number() OVER (
        PARTITION BY claim_id, member_id IS NULL
        ORDER BY landed_ts DESC, amount DESC, provider_id DESC, paid_amt DESC, diagnosis DESC,
            member_id DESC, status DESC, claim_date DESC, adjudicated_date DESC
    ) AS place
FROM records
