SELECT card_number, count(*) AS receipt_rows,
       (SELECT count(*) FROM holdings h WHERE h.card_number = r.card_number) AS holders
FROM receipts r
WHERE card_number IS NOT NULL
GROUP BY card_number
HAVING 1000 * count(*) > (SELECT count(card_number) FROM receipts)
