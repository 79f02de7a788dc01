SELECT CAST(date_trunc('month', signup) AS DATE) AS signup_month,
       count(*) FILTER (is_enrolled) AS enrolled,
       count(*) FILTER (NOT is_enrolled) AS missed,
       avg(CASE WHEN delay <= 30 THEN 1 ELSE 0 END) FILTER (is_enrolled) AS enrolled_rate,
       avg(CASE WHEN delay <= 30 THEN 1 ELSE 0 END) FILTER (NOT is_enrolled) AS missed_rate,
       enrolled_rate - missed_rate AS difference
FROM customers
WHERE signup BETWEEN DATE '2023-11-01' AND DATE '2024-04-30' AND coalesce(delay, 1) >= 1
GROUP BY signup_month
