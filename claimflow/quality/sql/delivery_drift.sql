WITH claims AS (
    SELECT true AS is_delivered, * FROM ${clean_claims}
    UNION ALL BY NAME
    SELECT false AS is_delivered, * FROM ${current_claims}
), described AS (
    SELECT
        is_delivered,
        unnest(['status', 'diagnosis', 'weekday', 'amount', 'paid_amt', 'turnaround']) AS attribute,
        unnest([status, diagnosis, dayname(claim_ts)] || list_transform(
            [amount, paid_amt, turnaround_days],
            lambda number: (sign(number) * length(bin(floor(abs(number))::BIGINT)))::VARCHAR
        )) AS value
    FROM claims
), shares AS (
    SELECT
        attribute, count(*) FILTER (is_delivered) AS delivered,
        count(*) FILTER (NOT is_delivered) AS loaded,
        (delivered + 0.5) / sum(delivered + 0.5) OVER (PARTITION BY attribute) AS new_share,
        (loaded + 0.5) / sum(loaded + 0.5) OVER (PARTITION BY attribute) AS old_share
    FROM described
    GROUP BY attribute, value
)
SELECT
    attribute, count(*) FILTER (loaded = 0) AS new_values,
    count(*) FILTER (delivered = 0) AS absent_values,
    sum((new_share - old_share) * ln(new_share / old_share)) AS stability_index,
    CASE
        WHEN stability_index < 0.1 THEN 'STABLE'
        WHEN stability_index < 0.25 THEN 'SHIFTED'
        ELSE 'DRIFTED'
    END AS status
FROM shares
GROUP BY attribute
