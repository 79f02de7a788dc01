SELECT push_id, false AS is_new FROM enrolled
UNION
SELECT push_id, true
FROM signups ANTI JOIN enrolled USING (push_id)
WHERE calendar_age = 1 AND push_id NOT IN (SELECT push_id FROM all_buyers)
