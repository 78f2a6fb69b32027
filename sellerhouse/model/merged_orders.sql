SELECT order_id, max(customer_id) AS customer_id, max(order_purchase_timestamp) AS purchased_at,
       max(order_delivered_customer_date) AS delivered_at,
       max(order_estimated_delivery_date) AS promised_at
FROM raw_orders WHERE order_id IS NOT NULL GROUP BY ALL
