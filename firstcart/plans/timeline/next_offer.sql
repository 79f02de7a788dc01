SELECT push_id, audience, due_date, round_no, step, offer,
       count(*) OVER (PARTITION BY push_id) AS remaining
FROM schedule SEMI JOIN enrolled USING (push_id) ANTI JOIN buyers USING (push_id)
WHERE due_date > DATE '2024-06-01'
QUALIFY row_number() OVER (PARTITION BY push_id ORDER BY due_date, round_no, step) = 1
