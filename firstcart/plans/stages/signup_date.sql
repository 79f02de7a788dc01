SELECT push_id, createdate, CAST(createdate AS DATE) AS signup_date FROM signups
