-- uses: items_with_seller
SELECT 'SP' AS scope, avg((delivered_on_time IS TRUE)::INT) AS on_time_rate,
       avg(delivery_delay_days) AS avg_delay_days, count(DISTINCT order_id) AS order_count
FROM items_with_seller WHERE seller_state = 'SP'
