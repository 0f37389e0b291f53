WITH observed AS (
    SELECT
        speciality, status = 'PENDING' AS is_pending,
        if(is_pending, (DATE '2025-11-01' - claim_date)::INT, turnaround_days) AS days
    FROM ${claims_with_speciality}
    WHERE status IN ('PENDING', 'PAID', 'DENIED', 'REJECTED') AND days >= 0
), steps AS (
    SELECT
        speciality, days, count(*) FILTER (NOT is_pending) AS decided,
        count(*) FILTER (is_pending) AS pending,
        (sum(count(*)) OVER (PARTITION BY speciality ORDER BY days DESC))::BIGINT AS waiting
    FROM observed
    GROUP BY speciality, days
)
SELECT
    *,
    product(1 - decided / waiting) OVER (PARTITION BY speciality ORDER BY days) AS undecided_share
FROM steps
