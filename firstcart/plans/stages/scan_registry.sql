SELECT push_id FROM registry WHERE push_id IS NOT NULL
