WITH members AS (
    SELECT CAST(date_trunc('week', signup) AS DATE) AS cohort_week,
           CASE WHEN delay < 0 THEN 0 ELSE delay // 7 END AS purchase_week,
           CAST(unnest(range(17)) AS INT) AS week_no
    FROM customers
)
SELECT cohort_week, week_no, count(*) AS customers,
       count(*) FILTER (purchase_week = week_no) AS new_buyers,
       count(*) FILTER (purchase_week <= week_no) AS total_buyers,
       total_buyers / count(*) AS rate
FROM members
WHERE cohort_week + 7 * week_no + 12 < DATE '2024-06-01'
GROUP BY cohort_week, week_no
