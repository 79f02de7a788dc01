SELECT push_id, false AS is_new FROM enrolled
UNION
SELECT push_id, true
FROM client_cards ANTI JOIN enrolled USING (push_id) ANTI JOIN buyers USING (push_id)
WHERE push_id IS NOT NULL AND createdate < TIMESTAMP '2024-06-01'
  AND loaded_at < CAST(createdate AS DATE) + INTERVAL 30 HOUR
