SELECT push_id, createdate,
       CAST(loaded_at AS DATE) + CASE WHEN hour(loaded_at) < 6 THEN 0 ELSE 1 END AS run_date,
       CAST(run_date - 61 AS TIMESTAMP) AS cutoff
FROM client_cards
