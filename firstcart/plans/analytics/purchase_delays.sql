SELECT audience, (epoch_us(first_purchase_at) - epoch_us(signed_up_at)) // 1000000 AS delay_seconds
FROM customers
WHERE is_enrolled AND first_purchase_at >= signed_up_at
