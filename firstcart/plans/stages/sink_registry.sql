SELECT push_id FROM enrolled
UNION
SELECT DISTINCT push_id
FROM signups
WHERE calendar_age = 1 AND push_id NOT IN (SELECT push_id FROM all_buyers)
