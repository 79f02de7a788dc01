SELECT b.push_id, e.audience, first_purchase_at, due_date, round_no, step, offer
FROM buyers b
JOIN enrolled e ON e.push_id = b.push_id
LEFT JOIN schedule s ON s.push_id = b.push_id AND due_date <= CAST(first_purchase_at AS DATE)
WHERE first_purchase_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.push_id ORDER BY due_date DESC, round_no, step) = 1
