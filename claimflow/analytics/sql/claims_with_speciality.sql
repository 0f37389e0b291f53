SELECT c.*, speciality FROM ${current_claims} c LEFT JOIN ${current_providers} USING (provider_id)
