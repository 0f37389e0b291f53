WITH RECURSIVE linked AS (
    SELECT provider_id_a AS a, provider_id_b AS b
    FROM ${provider_shared_members}
    WHERE 4 * shared_members >= members_a + members_b - shared_members
), links AS (
    SELECT unnest([a, b]) AS provider_id, unnest([b, a]) AS partner FROM linked
), reachable AS (
    SELECT provider_id, provider_id AS reached FROM ${provider_figures}
    UNION
    SELECT reachable.provider_id, partner FROM reachable JOIN links ON links.provider_id = reached
)
SELECT
    provider_id, min(reached) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.provider_id = reachable.provider_id) AS links
FROM reachable
GROUP BY provider_id
