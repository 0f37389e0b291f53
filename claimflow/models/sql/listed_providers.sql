SELECT * FROM provider_loads WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM provider_loads)
