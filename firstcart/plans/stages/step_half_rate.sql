SELECT push_id, createdate, elapsed_age AS age_days,
       CASE WHEN elapsed_age BETWEEN 6 AND 120 AND elapsed_age % 6 = 0
            THEN elapsed_age // 2 END AS step
FROM signups
