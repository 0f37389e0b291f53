SELECT * EXCLUDE (landed_ts) FROM ${landed_claims}
