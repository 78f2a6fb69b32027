SELECT order_id, sum(payment_value)::DECIMAL(20, 2) AS total_payment_value,
       count() AS payment_row_count
FROM raw_payments GROUP BY ALL
