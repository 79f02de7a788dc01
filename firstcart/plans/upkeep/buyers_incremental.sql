SELECT push_id, count(DISTINCT id_check) AS online_receipts, min(check_time) AS first_purchase_at,
       min(complete_at) AS known_at
FROM links
WHERE push_id IS NOT NULL
GROUP BY push_id
