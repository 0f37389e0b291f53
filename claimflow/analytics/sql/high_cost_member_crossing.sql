WITH running AS (
    SELECT
        member_id, year(claim_ts)::INT AS year, claim_id, claim_ts,
        row_number() OVER so_far AS claim_number,
        (sum(paid) OVER so_far)::DOUBLE AS paid_at_crossing,
        (sum(paid) OVER (PARTITION BY member_id, year(claim_ts)))::DOUBLE AS paid_in_year
    FROM ${current_claims}
    WHERE claim_ts IS NOT NULL
    WINDOW so_far AS (PARTITION BY member_id, year(claim_ts) ORDER BY claim_ts, claim_id)
)
SELECT *
FROM running
WHERE paid_at_crossing >= 50000
QUALIFY claim_number = min(claim_number) OVER (PARTITION BY member_id, year)
