WITH directory_checks AS (
    SELECT 'client_cards' AS table_name, count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM client_cards)) AS repeated_row,
           count(*) - count(push_id) AS null_push_id,
           count(*) - count(card_number) AS null_card_number,
           count(*) - count(createdate) AS null_createdate,
           count(*) FILTER (createdate > loaded_at) AS future_signup,
           count(*) FILTER (push_id IS NULL AND card_number IN (SELECT card_number FROM links))
               AS null_buyer
    FROM client_cards
),
receipt_checks AS (
    SELECT 'receipts' AS table_name, count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM receipts)) AS repeated_row,
           count(*) - count(id_check) AS null_id_check,
           count(*) - count(card_number) AS null_card_number,
           count(*) - count(check_time) AS null_check_time,
           count(*) - count(amount) AS null_amount,
           (SELECT count(card_number) FROM receipts ANTI JOIN client_cards USING (card_number))
               AS unknown_card,
           count(*) FILTER (id_check IN (
               SELECT id_check FROM receipts
               GROUP BY id_check HAVING count(DISTINCT card_number) > 1
           )) AS reused_number
    FROM receipts
),
sale_checks AS (
    SELECT 'online_sales' AS table_name, count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM online_sales)) AS repeated_row,
           count(*) - count(id_check) AS null_id_check,
           count(*) - count(line_no) AS null_line_no,
           (SELECT count(id_check) FROM online_sales ANTI JOIN receipts USING (id_check))
               AS unknown_receipt
    FROM online_sales
),
registry_checks AS (
    SELECT 'registry' AS table_name, count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM registry)) AS repeated_row,
           count(*) - count(push_id) AS null_push_id,
           (SELECT count(push_id) FROM registry ANTI JOIN client_cards USING (push_id))
               AS unknown_id
    FROM registry
)
SELECT table_name, check_name, failed_rows, total_rows
FROM (
    UNPIVOT (
        FROM directory_checks
        UNION ALL BY NAME FROM receipt_checks
        UNION ALL BY NAME FROM sale_checks
        UNION ALL BY NAME FROM registry_checks
    )
    ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME check_name VALUE failed_rows
)
