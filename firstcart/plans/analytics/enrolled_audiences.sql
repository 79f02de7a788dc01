SELECT push_id, audience FROM enrolled
