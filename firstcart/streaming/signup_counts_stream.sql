SELECT signup_date, CAST((push_id % 5 + 5) % 5 + 1 AS INT) AS audience, count(*) AS signups,
       count(*) FILTER (arrived_at < signup_date + INTERVAL 30 HOUR) AS on_time,
       count(*) FILTER (arrived_at >= signup_date + INTERVAL 30 HOUR) AS late
FROM (
    SELECT push_id, CAST(createdate AS DATE) AS signup_date, min(loaded_at) AS arrived_at
    FROM client_cards
    WHERE push_id IS NOT NULL AND createdate IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
