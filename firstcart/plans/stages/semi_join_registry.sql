SELECT push_id, card_number, createdate
FROM client_cards
WHERE push_id IN (SELECT push_id FROM registry)
