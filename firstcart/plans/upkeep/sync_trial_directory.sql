WITH live AS (
    SELECT push_id, card_number, CAST(createdate AS DATE) AS new_date
    FROM client_cards
    WHERE push_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY push_id, card_number ORDER BY loaded_at DESC, createdate DESC NULLS LAST
    ) = 1
),
trial AS (
    SELECT push_id, card_number, max(createdate) AS old_date
    FROM trial_cards
    WHERE push_id IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(l.push_id, t.push_id) AS push_id,
       coalesce(l.card_number, t.card_number) AS card_number,
       CASE
           WHEN t.push_id IS NULL THEN 'insert'
           WHEN l.push_id IS NULL THEN 'delete'
           WHEN old_date IS NOT DISTINCT FROM new_date THEN 'keep'
           ELSE 'update'
       END AS action,
       old_date, new_date
FROM live l
FULL JOIN trial t ON l.push_id = t.push_id AND l.card_number IS NOT DISTINCT FROM t.card_number
