SELECT id_check,
       CASE
           WHEN count(r.loaded_at) = 0 THEN 'no_receipt'
           WHEN count(r.card_number) = 0 THEN 'no_card'
           WHEN count(c.loaded_at) = 0 THEN 'unknown_card'
           ELSE 'no_id'
       END AS reason,
       sale_rows, first_loaded_at
FROM (
    SELECT id_check, count(*) AS sale_rows, min(loaded_at) AS first_loaded_at
    FROM online_sales
    WHERE id_check IS NOT NULL
    GROUP BY id_check
)
LEFT JOIN receipts r USING (id_check)
LEFT JOIN client_cards c ON c.card_number = r.card_number
GROUP BY id_check, sale_rows, first_loaded_at
HAVING count(c.push_id) = 0
