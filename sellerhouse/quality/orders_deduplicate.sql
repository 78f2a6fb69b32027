WITH kept AS (
    SELECT DISTINCT ON (order_id) * FROM raw_orders
    ORDER BY order_delivered_customer_date DESC, order_delivered_carrier_date DESC,
             order_approved_at DESC, order_purchase_timestamp DESC,
             order_estimated_delivery_date DESC, order_status DESC, customer_id DESC
), counted AS (
    SELECT order_id, count() AS source_rows, count(DISTINCT t) AS versions
    FROM raw_orders AS t GROUP BY order_id
)
FROM kept JOIN counted USING (order_id)
