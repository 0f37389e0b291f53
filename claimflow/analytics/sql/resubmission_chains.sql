WITH RECURSIVE claims AS ${current_claims}, parents AS (
    SELECT child.claim_id, parent.claim_id AS parent_claim_id
    FROM claims child JOIN claims parent USING (member_id, provider_id, diagnosis)
    WHERE parent.status IN ('DENIED', 'REJECTED') AND parent.claim_ts < child.claim_ts
        AND child.claim_date - parent.claim_date <= 60
    QUALIFY row_number() OVER (
        PARTITION BY child.claim_id ORDER BY parent.claim_ts DESC, parent.claim_id DESC
    ) = 1
), chains AS (
    SELECT *, parent_claim_id AS root_claim_id, 1 AS depth
    FROM parents
    WHERE parent_claim_id NOT IN (SELECT claim_id FROM parents)
    UNION ALL
    SELECT parents.*, root_claim_id, depth + 1
    FROM parents JOIN chains ON chains.claim_id = parents.parent_claim_id
)
SELECT chains.*, (own.claim_date - root.claim_date)::INT AS days_since_root, own.status
FROM chains
JOIN claims own ON own.claim_id = chains.claim_id
JOIN claims root ON root.claim_id = root_claim_id
