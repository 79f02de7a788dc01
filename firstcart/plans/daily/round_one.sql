SELECT push_id, CAST(createdate AS DATE) AS signup_date, age_days, audience, step,
       step || ' день' AS step_label, offer
FROM messages_today
WHERE round_no = 1
