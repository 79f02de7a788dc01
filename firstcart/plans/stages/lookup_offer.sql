SELECT push_id, createdate, audience, round_no, age_days, step, offer,
       CASE WHEN round_no = 1 THEN step || ' день' END AS step_label
FROM candidates_today
