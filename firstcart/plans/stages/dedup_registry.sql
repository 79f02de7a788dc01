SELECT push_id FROM enrolled
