WITH counts AS (
    SELECT
        count(*) - count(claim_id) AS not_null_claim_id,
        count(*) - count(member_id) AS not_null_member_id,
        count(*) - count(amount) AS not_null_amount,
        count(DISTINCT claim_id) FILTER (copies > 1) AS unique_claim_id,
        count(*) FILTER (paid_amt > amount) AS paid_within_amount,
        count(*) FILTER (amount >= 50000 AND high_value_flag != '1') AS high_value_flagged
    FROM (SELECT *, count(*) OVER (PARTITION BY claim_id) AS copies FROM ${fct_claims_full_refresh})
)
SELECT name AS test_name, value AS failures, if(value > 0, 'FAIL', 'PASS') AS status
FROM (UNPIVOT counts ON COLUMNS(*))
