WITH priced AS (
    SELECT
        provider_id, billed AS own,
        (sum(billed) OVER everyone - sum(billed) OVER itself)::DOUBLE
            / nullif(count(*) OVER everyone - count(*) OVER itself, 0) AS usual
    FROM ${current_claims}
    WHERE amount > 0 AND provider_id IS NOT NULL AND diagnosis IS NOT NULL
    WINDOW everyone AS (PARTITION BY diagnosis), itself AS (PARTITION BY diagnosis, provider_id)
)
SELECT
    provider_id, count(*) AS claims, sum(own)::DOUBLE AS billed, sum(usual) AS expected,
    billed / expected AS cost_index
FROM priced
WHERE usual IS NOT NULL
GROUP BY provider_id
