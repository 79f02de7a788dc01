SELECT push_id, createdate FROM signups
