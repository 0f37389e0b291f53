SELECT
    provider_id, speciality, claims AS total_claims, avg_turnaround_days,
    if(avg_turnaround_days > 15, 'HIGH_RISK', 'LOW_RISK') AS provider_risk_flag
FROM ${provider_figures} LEFT JOIN ${current_providers} USING (provider_id)
