SELECT id_check, card_number, check_time, amount, loaded_at FROM current_receipts
