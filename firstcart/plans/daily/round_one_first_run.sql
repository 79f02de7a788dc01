WITH trial AS (
    SELECT DISTINCT push_id, createdate AS signup_date,
           CAST(DATE '2024-06-01' - createdate AS INT) AS age_days,
           CAST((push_id % 5 + 5) % 5 + 1 AS INT) AS audience
    FROM trial_cards
    WHERE push_id NOT IN (
        SELECT push_id
        FROM trial_cards JOIN receipts USING (card_number) JOIN online_sales USING (id_check)
    )
)
SELECT push_id, signup_date, age_days, audience, step, step || ' день' AS step_label, offer
FROM trial JOIN live_offers USING (audience)
WHERE round_no = 1 AND step = age_days AND offer IS NOT NULL
  AND push_id IN (SELECT push_id FROM trial WHERE age_days = 1)
