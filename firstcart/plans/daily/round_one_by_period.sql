SELECT push_id, createdate, calendar_age AS age_days, audience, step, offer
FROM signups JOIN live_offers USING (audience)
WHERE round_no = 1 AND offer IS NOT NULL AND calendar_age BETWEEN 1 AND 60
  AND step = CASE WHEN calendar_age = 1 THEN 1 ELSE 3 * ceil(calendar_age / 3) END
  AND push_id IN (SELECT push_id FROM enrolled_today)
  AND push_id NOT IN (SELECT push_id FROM all_buyers)
