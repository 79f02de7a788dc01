SELECT DISTINCT push_id FROM signups WHERE calendar_age = 1
