SELECT push_id, entries, audience, age_days,
       CASE
           WHEN NOT EXISTS (SELECT 1 FROM client_cards c WHERE c.push_id = e.push_id) THEN 'unknown'
           WHEN push_id IN (SELECT push_id FROM buyers) THEN 'buyer'
           WHEN age_days IS NULL THEN 'undated'
           WHEN age_days < 1 THEN 'waiting'
           WHEN age_days <= 60 THEN 'round_one'
           WHEN age_days <= 120 THEN 'round_two'
           ELSE 'finished'
       END AS status
FROM enrolled e
JOIN (SELECT push_id, count(*) AS entries FROM registry GROUP BY push_id) USING (push_id)
LEFT JOIN (SELECT push_id, min(calendar_age) AS age_days FROM signups GROUP BY push_id)
    USING (push_id)
