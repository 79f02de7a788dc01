WITH sizes AS (
    SELECT CAST(date_trunc('week', signup) AS DATE) AS cohort_week, a.audience,
           count(*) FILTER (c.audience = a.audience) AS size, count(*) AS total
    FROM customers c JOIN audiences a ON true
    WHERE is_enrolled
    GROUP BY ALL
)
SELECT cohort_week, audience, size AS customers, size / total AS share,
       sum(pow(size - total / 5, 2) / (total / 5)) OVER (PARTITION BY cohort_week) AS chi_square,
       chi_square > 13.277 AS unbalanced
FROM sizes
