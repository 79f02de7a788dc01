SELECT push_id, createdate, calendar_age AS age_days,
       CASE
           WHEN createdate IS NULL THEN 'no_date'
           WHEN calendar_age > 60 THEN 'too_old'
           WHEN calendar_age < 1 THEN 'too_new'
           WHEN push_id IN (SELECT push_id FROM buyers) THEN 'buyer'
           WHEN EXISTS (SELECT 1 FROM all_buyers WHERE all_buyers.push_id IS NULL) THEN 'blocked'
           WHEN push_id NOT IN (SELECT push_id FROM enrolled_today) THEN 'not_enrolled'
           WHEN calendar_age <> 1 AND calendar_age % 3 <> 0 THEN 'between_steps'
           WHEN offer IS NULL THEN 'no_offer'
           ELSE 'recipient'
       END AS reason
FROM (SELECT DISTINCT push_id, createdate FROM client_cards WHERE push_id IS NOT NULL)
LEFT JOIN signups s USING (push_id, createdate)
LEFT JOIN live_offers o ON round_no = 1 AND o.audience = s.audience AND step = calendar_age
