SELECT DISTINCT
    provider_id, provider_name, speciality, city, state, coalesce(claims, 0) AS total_claims,
    avg_turnaround_days, if(avg_turnaround_days > 15, 'HIGH_RISK', 'LOW_RISK') AS provider_risk_flag
FROM ${listed_providers} LEFT JOIN ${provider_figures} USING (provider_id)
