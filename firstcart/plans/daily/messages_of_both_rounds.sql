-- What the daily run gives for a workbook that holds the same offers as offer_sheet.
SELECT round_no, push_id, createdate, age_days, audience, step, offer FROM messages_today
