SELECT push_id, c.card_number, createdate, id_check, r.card_number IS NOT NULL AS has_receipt
FROM client_cards c LEFT JOIN receipts r ON r.card_number = c.card_number
