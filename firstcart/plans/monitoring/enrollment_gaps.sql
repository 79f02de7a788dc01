WITH due_ids AS (
    SELECT push_id, CAST(createdate AS DATE) + 1 AS run_date, min(loaded_at) AS arrived_at,
           push_id IN (SELECT push_id FROM enrolled) AS is_enrolled
    FROM client_cards ANTI JOIN buyers USING (push_id)
    WHERE push_id IS NOT NULL
    GROUP BY push_id, run_date
),
days AS (
    SELECT run_date, count(push_id) AS due, count(*) FILTER (is_enrolled) AS enrolled,
           count(*) FILTER (NOT is_enrolled AND arrived_at >= started_at) AS late
    FROM runs LEFT JOIN due_ids USING (run_date)
    WHERE run_date < DATE '2024-06-01'
    GROUP BY run_date
)
SELECT *, due - enrolled - late AS unexplained, unexplained > enrolled AS missed_run FROM days
