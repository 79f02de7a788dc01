WITH card_use AS (
    SELECT card_number, count(*) AS all_receipts, count(*) FILTER (is_online) AS online_receipts
    FROM current_receipts
    GROUP BY card_number
),
online_cards AS (SELECT push_id, count(DISTINCT card_number) AS cards FROM links GROUP BY push_id)
SELECT card_number, count(*) AS holders,
       CAST(count(DISTINCT (push_id % 5 + 5) % 5) AS INT) AS audiences,
       coalesce(max(all_receipts), 0) AS all_receipts,
       coalesce(max(online_receipts), 0) AS online_receipts,
       count(*) FILTER (card_use.online_receipts > 0 AND cards = 1) AS excluded_holders
FROM holdings LEFT JOIN card_use USING (card_number) LEFT JOIN online_cards USING (push_id)
GROUP BY card_number
HAVING count(*) > 1
