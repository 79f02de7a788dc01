SELECT round_no, step, audience, o.offer, count(push_id) AS due, count(c.offer) AS messages,
       count(DISTINCT push_id) FILTER (c.offer IS NOT NULL) AS customers
FROM live_offers o LEFT JOIN candidates_today c USING (round_no, audience, step)
GROUP BY ALL
