SELECT latest.path, latest.saved_at,
       count(*) FILTER (due.offer IS NULL AND draft.offer IS NOT NULL) AS gained,
       count(*) FILTER (due.offer IS NOT NULL AND draft.offer IS NULL) AS lost,
       count(*) FILTER (due.offer <> draft.offer) AS changed,
       count(*) FILTER (due.offer = draft.offer) AS unchanged
FROM (SELECT path, max(saved_at) AS saved_at, 1 AS round_no FROM saves GROUP BY path) latest
LEFT JOIN (SELECT * FROM unblocked_today WHERE step IS NOT NULL) due USING (round_no)
LEFT JOIN saved_offers draft USING (path, saved_at, round_no, audience, step)
GROUP BY ALL
