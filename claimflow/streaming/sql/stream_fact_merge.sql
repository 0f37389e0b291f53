SELECT * FROM ${fct_claims_full_refresh}
