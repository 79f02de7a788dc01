SELECT run_date, round_no, push_id, createdate, audience, step, offer FROM contacts
