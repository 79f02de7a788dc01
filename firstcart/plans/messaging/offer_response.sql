WITH
sent AS (
    SELECT DISTINCT *, (push_id % 5 + 5) % 5 + 1 AS audience
    FROM message_log SEMI JOIN round_steps USING (round_no, step)
    WHERE status = 'sent' AND push_id IS NOT NULL AND sent_at IS NOT NULL
),
answered AS (
    SELECT message_id, true AS is_answered
    FROM sent JOIN buyers USING (push_id)
    WHERE sent_at <= first_purchase_at
    QUALIFY row_number() OVER (PARTITION BY push_id ORDER BY sent_at DESC, message_id DESC) = 1
        AND first_purchase_at
            < sent_at + to_hours(CASE WHEN step = 1 THEN 48 WHEN round_no = 1 THEN 72 ELSE 144 END)
)
SELECT round_no, step, live_offers.audience, offer, count(message_id) AS messages,
       count(is_answered) AS orders, count(is_answered) / nullif(count(message_id), 0) AS rate
FROM live_offers
LEFT JOIN sent USING (round_no, step, audience)
LEFT JOIN answered USING (message_id)
GROUP BY ALL
