SELECT push_id, card_number, createdate
FROM client_cards
WHERE createdate > TIMESTAMP '2024-02-02' AND createdate < TIMESTAMP '2024-04-02'
