SELECT due_date AS run_date, round_no, step, audience, offer, count(*) AS messages,
       count(DISTINCT push_id) AS customers
FROM schedule SEMI JOIN enrolled_today USING (push_id) ANTI JOIN buyers USING (push_id)
WHERE due_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
GROUP BY ALL
