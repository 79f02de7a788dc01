SELECT *,
       CASE WHEN due = 0 THEN 'unexpected' WHEN sent > due THEN 'surplus'
            WHEN failed > 0 THEN 'failed' ELSE 'unsent' END AS issue
FROM (
    SELECT send_date, round_no, step, push_id, coalesce(n_due, 0) AS due,
           coalesce(n_sent, 0) AS sent, coalesce(n_failed, 0) AS failed
    FROM (
        SELECT run_date AS send_date, round_no, step, push_id, count(*) AS n_due
        FROM contacts
        GROUP BY ALL
    )
    FULL JOIN (
        SELECT CAST(sent_at AS DATE) AS send_date, round_no, step, push_id,
               count(DISTINCT message_id) FILTER (status = 'sent') AS n_sent,
               count(DISTINCT message_id) FILTER (status = 'failed') AS n_failed
        FROM message_log
        WHERE round_no IS NOT NULL AND step IS NOT NULL AND push_id IS NOT NULL
        GROUP BY ALL
    ) USING (send_date, round_no, step, push_id)
)
WHERE send_date < DATE '2024-06-01' AND sent <> due
