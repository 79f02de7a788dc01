WITH saved AS (
    SELECT push_id FROM enrolled
    UNION
    SELECT push_id
    FROM signups
    WHERE calendar_age IN (1, 2) AND push_id NOT IN (SELECT push_id FROM all_buyers)
)
SELECT 'registry' AS store, push_id, NULL AS step, NULL AS audience FROM saved
UNION ALL
SELECT 'list', push_id, step, audience
FROM in_window SEMI JOIN saved USING (push_id)
WHERE round_no = 1 AND offer IS NOT NULL AND push_id NOT IN (SELECT push_id FROM all_buyers)
