SELECT push_id FROM all_buyers
