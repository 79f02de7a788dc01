SELECT push_id, min(CAST(createdate AS DATE) + 1) AS run_date
FROM signups ANTI JOIN enrolled USING (push_id)
WHERE CAST(createdate AS DATE) + 1 BETWEEN DATE '2023-11-01' AND DATE '2024-05-31'
  AND push_id NOT IN (SELECT push_id FROM all_buyers)
GROUP BY push_id
