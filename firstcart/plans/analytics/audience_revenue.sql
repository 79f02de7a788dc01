WITH channels(channel) AS (VALUES ('online'), ('store')),
spending AS (
    SELECT push_id, audience, channel,
           coalesce(sum(amount) FILTER (
               CAST(check_time AS DATE) - signup BETWEEN 1 AND 60
               AND is_online = (channel = 'online')
           ), 0) AS spend
    FROM customers
    JOIN channels ON true
    LEFT JOIN holdings USING (push_id)
    LEFT JOIN current_receipts USING (card_number)
    WHERE is_enrolled AND signup < DATE '2024-04-02'
    GROUP BY push_id, audience, channel
)
SELECT audience, channel, count(push_id) AS customers, coalesce(sum(spend), 0) AS revenue,
       avg(spend) AS mean_spend, stddev_samp(spend) AS stddev_spend
FROM audiences JOIN channels ON true LEFT JOIN spending USING (audience, channel)
GROUP BY ALL
