SELECT push_id, count(DISTINCT id_check) AS online_receipts, min(check_time) AS first_purchase_at,
       max(check_time) AS last_purchase_at, min(sale_loaded_at) AS first_seen_at
FROM links
WHERE push_id IS NOT NULL
GROUP BY push_id
