SELECT * FROM ${fct_member_claims_daily}
