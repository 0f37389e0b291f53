WITH tests AS (
    SELECT sum(failures)::BIGINT AS failures FROM ${fct_claims_tests}
), independent (node, row_count) AS (
    SELECT 'staging_claims', count(*) FROM ${staging_claims}
    UNION ALL SELECT 'staging_providers', count(*) FROM ${staging_providers}
    UNION ALL SELECT 'staging_members', count(*) FROM ${staging_members}
    UNION ALL SELECT 'fct_claims', count(*) FROM ${fct_claims_full_refresh}
    UNION ALL SELECT 'members_snapshot', count(*) FROM ${members_snapshot}
    UNION ALL SELECT 'dim_members', count(*) FROM ${dim_members}
), marts (node, row_count) AS (
    SELECT 'dim_providers', count(*) FROM ${dim_providers}
    UNION ALL SELECT 'fct_member_claims_daily', count(*) FROM ${fct_member_claims_daily}
)
SELECT 1 AS attempt, node, 'BUILT' AS status, row_count FROM independent
UNION ALL SELECT 1, 'fct_claims_tests', if(failures > 0, 'FAIL', 'PASS'), failures FROM tests
UNION ALL SELECT 1, node, 'SKIPPED', NULL FROM marts WHERE (FROM tests) > 0
UNION ALL SELECT 2, 'fct_claims_tests', 'WARN', failures FROM tests WHERE failures > 0
UNION ALL SELECT if((FROM tests) > 0, 2, 1), node, 'BUILT', row_count FROM marts
