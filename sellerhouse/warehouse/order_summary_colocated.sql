-- uses: fact_orders, fact_payments, fact_reviews
SELECT order_id, order_status, purchase_date, delivery_delay_days, total_payment_value,
       ifnull(payment_row_count, 0) AS payment_row_count, review_score
FROM fact_orders LEFT JOIN fact_payments USING (order_id) LEFT JOIN fact_reviews USING (order_id)
