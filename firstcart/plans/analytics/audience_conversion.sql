SELECT audience, horizon_days, customers, converted, converted / nullif(customers, 0) AS rate,
       sqrt(rate * (1 - rate) / nullif(customers, 0)) AS std_error
FROM conversion_counts
