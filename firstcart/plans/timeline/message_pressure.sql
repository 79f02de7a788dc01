WITH
due AS (SELECT * FROM schedule SEMI JOIN enrolled USING (push_id) ANTI JOIN buyers USING (push_id)),
weeks AS (
    SELECT push_id, audience, first_day, count(*) AS messages
    FROM (SELECT DISTINCT push_id, due_date AS first_day FROM due) JOIN due USING (push_id)
    WHERE due_date BETWEEN first_day AND first_day + 6
    GROUP BY ALL
)
SELECT push_id, audience, count(*) AS crowded_windows, max(messages) AS peak_messages,
       first(first_day ORDER BY messages DESC, first_day) AS peak_start
FROM weeks
WHERE messages > 3
GROUP BY ALL
