WITH listed AS (
    SELECT
        member_id, ingestion_ts, dense_rank() OVER (ORDER BY ingestion_ts) AS load,
        ingestion_ts = min(ingestion_ts) OVER (PARTITION BY member_id) AS is_new
    FROM ${member_rows}
), extracts AS (
    SELECT
        now.ingestion_ts, count(*) AS members, count(*) FILTER (now.is_new) AS joined,
        count(before.member_id) AS stayed,
        count(*) FILTER (NOT now.is_new AND before.member_id IS NULL) AS returned
    FROM listed now
    LEFT JOIN listed before ON before.member_id = now.member_id AND before.load = now.load - 1
    GROUP BY now.ingestion_ts
)
SELECT
    *, lag(members, 1, 0) OVER loads - stayed AS departed,
    stayed / lag(members) OVER loads AS retention
FROM extracts
WINDOW loads AS (ORDER BY ingestion_ts)
