SELECT push_id, createdate, calendar_age AS age_days, step, step || ' день' AS step_label
FROM signups LEFT JOIN round_steps ON round_no = 1 AND step = calendar_age
