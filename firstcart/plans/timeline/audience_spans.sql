WITH active AS (
    SELECT DISTINCT push_id, audience, day
    FROM (
        SELECT push_id, audience,
               CAST(createdate AS DATE) + CAST(unnest(range(1, 121)) AS INT) AS day
        FROM signups SEMI JOIN enrolled USING (push_id)
    )
    LEFT JOIN buyers USING (push_id)
    WHERE first_purchase_at IS NULL OR day <= CAST(first_purchase_at AS DATE)
)
SELECT push_id, audience, min(day) AS entered_on, max(day) AS left_on
FROM (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY push_id ORDER BY day) AS INT) AS stretch
    FROM active
)
GROUP BY push_id, audience, stretch
