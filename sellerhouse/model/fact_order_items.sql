-- uses: order_lines
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, item_total,
       purchase_date, delivered_on_time, delivery_delay_days
FROM order_lines
