SELECT DISTINCT id_check, card_number, r.loaded_at AS receipt_loaded_at
FROM receipts r JOIN online_sales s USING (id_check)
WHERE s.loaded_at BETWEEN r.loaded_at - INTERVAL 168 HOUR AND r.loaded_at + INTERVAL 168 HOUR
