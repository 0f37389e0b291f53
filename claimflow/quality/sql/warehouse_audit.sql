WITH orphans AS ${claims_orphan_keys}, providers AS ${dim_providers}, periods AS (
    SELECT
        member_id,
        dbt_valid_to IS DISTINCT FROM
            lead(dbt_valid_from) OVER (PARTITION BY member_id ORDER BY dbt_valid_from) AS is_broken
    FROM ${dim_members}
), results (model, test_name, failures) AS (
    SELECT 'fct_claims', test_name, failures FROM ${fct_claims_tests}
    UNION ALL
    SELECT 'fct_claims', 'accepted_status', count(*)
    FROM ${current_claims}
    WHERE status NOT IN ('PAID', 'DENIED', 'PENDING', 'REJECTED')
    UNION ALL
    SELECT 'fct_claims', 'known_' || column_name, coalesce(sum(claims), 0)::BIGINT
    FROM (VALUES ('member_id'), ('provider_id')) links (column_name)
    LEFT JOIN orphans USING (column_name)
    GROUP BY column_name
    UNION ALL
    SELECT 'dim_members', 'valid_periods', count(DISTINCT member_id) FROM periods WHERE is_broken
    UNION ALL
    SELECT 'dim_providers', 'not_null_provider_id', count(*) - count(provider_id) FROM providers
    UNION ALL
    SELECT 'dim_providers', 'unique_provider_id', count(*)
    FROM (SELECT provider_id FROM providers GROUP BY provider_id HAVING count(provider_id) > 1)
    UNION ALL
    SELECT 'dim_providers', 'accepted_provider_risk_flag', count(*)
    FROM providers
    WHERE provider_risk_flag NOT IN ('HIGH_RISK', 'LOW_RISK')
    UNION ALL
    SELECT
        'fct_claims', unnest(['accepted_claim_value_bucket', 'accepted_high_value_flag']),
        unnest([
            count(*) FILTER (claim_value_bucket NOT IN ('HIGH', 'NORMAL')),
            count(*) FILTER (high_value_flag NOT IN ('1', '0'))
        ])
    FROM ${fct_claims_full_refresh}
    UNION ALL
    SELECT
        'dim_members',
        unnest([
            'unique_version', 'not_null_member_id', 'not_null_dbt_valid_from', 'accepted_is_current'
        ]),
        unnest([
            count(DISTINCT (member_id, dbt_valid_from)) FILTER (copies > 1),
            count(*) - count(member_id), count(*) - count(dbt_valid_from),
            count(*) FILTER (is_current NOT IN ('Y', 'N'))
        ])
    FROM (
        SELECT *, count(*) OVER (PARTITION BY member_id, dbt_valid_from) AS copies
        FROM ${dim_members}
    )
    UNION ALL
    SELECT
        'fct_member_claims_daily',
        unnest(['unique_member_day', 'not_null_member_id', 'has_claims']),
        unnest([
            count(DISTINCT (member_id, claim_date)) FILTER (copies > 1),
            count(*) - count(member_id), count(*) FILTER (total_claims <= 0)
        ])
    FROM (
        SELECT *, count(*) OVER (PARTITION BY member_id, claim_date) AS copies
        FROM ${fct_member_claims_daily}
    )
    UNION ALL
    SELECT model, 'adds_up_to_fact', (NOT reconciled)::BIGINT
    FROM ${mart_reconciliation}
    WHERE model <> 'fct_claims'
)
SELECT *, if(failures > 0, 'FAIL', 'PASS') AS status FROM results
