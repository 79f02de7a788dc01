SELECT createdate, push_id, age_days, audience, offer FROM messages_today WHERE audience = 1
