SELECT offer, count(*) AS candidates
FROM candidates_today
WHERE round_no = 1 AND age_days <> 0
GROUP BY offer
