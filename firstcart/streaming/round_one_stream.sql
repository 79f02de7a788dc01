SELECT push_id, createdate, audience, step, offer
FROM unblocked_today
WHERE round_no = 1 AND offer IS NOT NULL
