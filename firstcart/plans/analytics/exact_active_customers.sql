SELECT report_date, count(DISTINCT push_id) AS active_ids,
       count(DISTINCT push_id) FILTER (is_online) AS online_ids
FROM (SELECT DATE '2023-07-01' + CAST(unnest(range(336)) AS INT) AS report_date)
LEFT JOIN (
    SELECT push_id, id_check IN (SELECT id_check FROM online_sales) AS is_online,
           CAST(check_time AS DATE) + CAST(unnest(range(30)) AS INT) AS report_date
    FROM holdings JOIN receipts USING (card_number)
) USING (report_date)
GROUP BY report_date
