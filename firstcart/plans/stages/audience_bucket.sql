SELECT DISTINCT push_id, CAST((push_id % 5 + 5) % 5 + 1 AS INT) AS audience
FROM client_cards
WHERE push_id IS NOT NULL
