SELECT claim_id, amount, count(*) OVER () AS suspect_claims
FROM ${clean_claims}
WHERE amount <= 0
ORDER BY claim_id
LIMIT 10
