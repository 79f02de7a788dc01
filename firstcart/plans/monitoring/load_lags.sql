SELECT table_name, CAST(date_trunc('month', loaded_at) AS DATE) AS load_month,
       CAST(floor((epoch_us(loaded_at) - epoch_us(happened_at)) / 1e6) AS BIGINT) AS lag_seconds
FROM (
    SELECT 'client_cards' AS table_name, createdate AS happened_at, loaded_at FROM client_cards
    UNION ALL
    SELECT 'receipts', check_time, loaded_at FROM receipts
)
WHERE happened_at IS NOT NULL
