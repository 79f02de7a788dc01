SELECT push_id, createdate, elapsed_age AS age_days FROM signups
