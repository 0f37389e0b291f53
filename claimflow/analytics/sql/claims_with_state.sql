SELECT c.*, state FROM ${current_claims} c LEFT JOIN ${current_members} USING (member_id)
