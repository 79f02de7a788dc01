SELECT push_id, card_number, createdate
FROM client_cards
WHERE createdate > TIMESTAMP '2024-04-01'
