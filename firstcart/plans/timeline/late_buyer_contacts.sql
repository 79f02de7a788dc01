SELECT push_id, first_purchase_at, known_at, count(*) AS wasted_contacts,
       max(run_date) AS last_run_date
FROM contacts JOIN buyers USING (push_id) JOIN runs USING (run_date)
WHERE first_purchase_at < started_at
GROUP BY ALL
