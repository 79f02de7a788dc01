WITH durations AS (
    SELECT audience, first_purchase_at < TIMESTAMP '2024-06-01' AS is_event,
           CASE WHEN is_event THEN delay ELSE DATE '2024-05-31' - signup END AS duration
    FROM customers
    WHERE is_enrolled AND coalesce(delay, 1) >= 1
),
days AS (
    SELECT audience, day_no, count(*) FILTER (duration >= day_no) AS at_risk,
           count(*) FILTER (is_event AND duration = day_no) AS buyers
    FROM (SELECT audience, CAST(unnest(range(1, 121)) AS INT) AS day_no FROM audiences)
    LEFT JOIN durations USING (audience)
    GROUP BY ALL
)
SELECT *, product(1 - buyers / greatest(at_risk, 1)) OVER (PARTITION BY audience ORDER BY day_no)
    AS survival
FROM days
