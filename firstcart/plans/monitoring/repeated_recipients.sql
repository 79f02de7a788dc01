SELECT push_id, count(*) AS messages, count(DISTINCT (round_no, step)) AS lists,
       count(DISTINCT offer) AS offers, count(DISTINCT round_no) = 2 AS both_rounds
FROM messages_today
GROUP BY push_id
HAVING count(*) > 1
