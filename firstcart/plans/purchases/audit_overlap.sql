WITH listed AS (
    SELECT DISTINCT push_id, createdate FROM client_cards SEMI JOIN enrolled USING (push_id)
)
SELECT push_id, listed.createdate AS listed_createdate, links.createdate AS card_createdate,
       id_check
FROM listed JOIN links USING (push_id)
