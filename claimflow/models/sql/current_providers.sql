SELECT *
FROM ${provider_rows}
QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY provider_id)
