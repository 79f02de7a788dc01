SELECT CAST(date_trunc('week', run_date) AS DATE) AS week_start, audience, count(*) AS messages,
       count(DISTINCT push_id) AS reach
FROM contacts
GROUP BY CUBE (week_start, audience)
HAVING count(*) > 0
