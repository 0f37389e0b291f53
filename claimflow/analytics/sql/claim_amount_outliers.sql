WITH priced AS (
    SELECT * FROM ${current_claims} WHERE amount > 0 AND diagnosis IS NOT NULL
), quartiles AS (
    SELECT
        diagnosis,
        list(billed ORDER BY billed)[(count(*) + 3) // 4] AS low,
        list(billed ORDER BY billed)[(3 * count(*) + 3) // 4] AS high
    FROM priced
    GROUP BY diagnosis
    HAVING count(*) >= 20
)
SELECT
    claim_id, provider_id, diagnosis, amount, low::DOUBLE AS q1, high::DOUBLE AS q3,
    (high + 3 * (high - low))::DOUBLE AS fence
FROM priced JOIN quartiles USING (diagnosis)
WHERE billed > high + 3 * (high - low)
