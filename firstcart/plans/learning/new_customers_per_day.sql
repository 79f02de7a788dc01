SELECT signup AS signup_date, audience, count(*) AS actual FROM customers GROUP BY ALL
