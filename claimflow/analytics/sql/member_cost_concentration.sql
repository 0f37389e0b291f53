WITH members AS (
    SELECT
        sum(paid) AS cost,
        ceil(100 * row_number() OVER (ORDER BY sum(paid) DESC, member_id) / count(*) OVER ())::INT
            AS percentile
    FROM ${current_claims}
    GROUP BY member_id
)
SELECT
    percentile, count(*) AS members, sum(cost)::DOUBLE AS total_paid,
    min(cost)::DOUBLE AS least_member_paid,
    (sum(sum(cost)) OVER (ORDER BY percentile))::DOUBLE / nullif(sum(sum(cost)) OVER (), 0)
        AS cumulative_share
FROM members
GROUP BY percentile
