SELECT
    CASE
        WHEN claim_id IS NULL THEN 'MISSING_CLAIM_ID'
        WHEN coalesce(trim(raw_member_id, ' '), '') = '' THEN 'MISSING_MEMBER_ID'
        WHEN member_id IS NULL THEN 'BAD_MEMBER_ID'
        ELSE 'DUPLICATE'
    END AS reason,
    claim_id, member_id, amount, status, landed_ts
FROM ${standardised_claims}
WHERE NOT identified OR place > 1
