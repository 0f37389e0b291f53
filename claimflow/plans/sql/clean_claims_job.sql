SELECT * REPLACE (TIMESTAMP '2025-11-08 06:00:00' AS ingestion_ts) FROM ${clean_claims}
