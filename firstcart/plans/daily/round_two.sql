SELECT push_id, createdate, age_days, audience, step, offer
FROM messages_today
WHERE round_no = 2 AND push_id IN (SELECT push_id FROM enrolled)
