SELECT push_id, createdate, audience, round_no, age_days, step, offer FROM messages_today
