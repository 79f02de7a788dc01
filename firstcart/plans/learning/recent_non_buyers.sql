SELECT push_id, coalesce(first_purchase_at < TIMESTAMP '2024-05-31', false) AS bought, age
FROM (
    SELECT push_id, DATE '2024-05-01' - CAST(min(createdate) AS DATE) AS age
    FROM client_cards
    WHERE push_id IS NOT NULL AND loaded_at < TIMESTAMP '2024-05-01'
    GROUP BY push_id
)
LEFT JOIN buyers USING (push_id)
WHERE age BETWEEN 1 AND 120 AND coalesce(first_purchase_at >= TIMESTAMP '2024-05-01', true)
