SELECT * FROM ${member_rows} QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY member_id)
