SELECT push_id, push_id IN (SELECT push_id FROM buyers) AS is_buyer FROM enrolled
