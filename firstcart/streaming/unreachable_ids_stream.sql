SELECT push_id, last_sent_at, min(sent_at) AS failing_since,
       count(DISTINCT CAST(sent_at AS DATE)) AS failed_days
FROM (
    SELECT *, max(sent_at) FILTER (status = 'sent') OVER (PARTITION BY push_id) AS last_sent_at
    FROM message_log
    WHERE push_id IS NOT NULL
)
WHERE status = 'failed' AND (last_sent_at IS NULL OR sent_at > last_sent_at)
GROUP BY ALL
HAVING failed_days >= 3
