SELECT push_id, card_number, createdate
FROM client_cards
WHERE CAST(createdate AS DATE) <> DATE '2024-06-01'
