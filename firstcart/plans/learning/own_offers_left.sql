SELECT push_id, CAST(count(*) AS INT) AS offers_left
FROM schedule SEMI JOIN enrolled USING (push_id) ANTI JOIN buyers USING (push_id)
SEMI JOIN (
    SELECT push_id, min(createdate) AS createdate
    FROM client_cards
    WHERE loaded_at < TIMESTAMP '2024-06-01'
    GROUP BY push_id
) USING (push_id, createdate)
WHERE createdate < TIMESTAMP '2024-06-01' AND due_date >= DATE '2024-06-01'
GROUP BY push_id
