-- uses: order_lines
SELECT order_id, order_item_id, product_id, seller_id, order_status, item_total, purchase_date,
       delivered_on_time
FROM order_lines
