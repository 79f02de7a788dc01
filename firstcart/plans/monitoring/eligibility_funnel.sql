WITH survivors AS (
    SELECT round_no, 1 AS stage_no, push_id FROM signups JOIN label_rows ON true
    UNION ALL
    SELECT round_no, 2, push_id FROM in_window
    UNION ALL
    SELECT round_no, 3, push_id FROM in_window WHERE push_id NOT IN (SELECT push_id FROM all_buyers)
    UNION ALL
    SELECT round_no, 4, push_id FROM candidates_today
    UNION ALL
    SELECT round_no, 5, push_id FROM candidates_today WHERE step IS NOT NULL
    UNION ALL
    SELECT round_no, 6, push_id FROM messages_today
),
stages(stage_no, stage) AS (
    VALUES (1, 'signed_up'), (2, 'in_window'), (3, 'non_buyer'), (4, 'enrolled'), (5, 'on_step'),
           (6, 'has_offer')
)
SELECT round_no, stage_no, stage, count(push_id) AS signups, count(DISTINCT push_id) AS customers
FROM label_rows JOIN stages ON true LEFT JOIN survivors USING (round_no, stage_no)
GROUP BY ALL
