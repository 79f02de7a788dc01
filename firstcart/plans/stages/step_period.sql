SELECT push_id, createdate, calendar_age AS age_days,
       CASE
           WHEN calendar_age = 1 THEN 1
           WHEN calendar_age BETWEEN 2 AND 60 THEN (calendar_age + 2) // 3 * 3
       END AS step
FROM signups
