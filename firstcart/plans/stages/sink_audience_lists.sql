SELECT push_id, step, audience FROM messages_today WHERE round_no = 1
