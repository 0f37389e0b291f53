SELECT *, year(join_ts)::INT AS join_year, month(join_ts)::INT AS join_month
FROM member_loads
WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM member_loads)
