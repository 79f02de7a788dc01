SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INT) AS spend_fifth
FROM (
    SELECT push_id, count(*) AS visits, coalesce(sum(amount), 0) AS spend,
           CAST(DATE '2024-06-01' - CAST(max(check_time) AS DATE) AS INT) AS recency_days
    FROM holdings JOIN current_receipts USING (card_number) ANTI JOIN buyers USING (push_id)
    GROUP BY push_id
)
