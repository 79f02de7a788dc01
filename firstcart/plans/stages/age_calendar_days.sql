SELECT push_id, createdate, calendar_age AS age_days FROM signups
