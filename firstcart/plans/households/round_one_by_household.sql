SELECT cluster_id, push_id, createdate, audience, step, offer,
       count(*) OVER (PARTITION BY cluster_id) - 1 AS suppressed
FROM unblocked_today JOIN households USING (push_id)
WHERE round_no = 1 AND offer IS NOT NULL
  AND cluster_id NOT IN (SELECT cluster_id FROM households JOIN buyers USING (push_id))
QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY createdate, push_id) = 1
