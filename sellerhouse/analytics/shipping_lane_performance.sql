-- uses: order_lines, one_row_per_seller, one_row_per_customer
SELECT seller_state, customer_state, count() AS line_count, count(DISTINCT order_id) AS order_count,
       avg(freight_value) AS avg_freight, avg(fulfillment_days) AS avg_fulfillment_days,
       count() FILTER (delivered_on_time) / count() AS on_time_rate
FROM order_lines LEFT JOIN one_row_per_seller USING (seller_id)
LEFT JOIN one_row_per_customer USING (customer_id)
GROUP BY ALL
