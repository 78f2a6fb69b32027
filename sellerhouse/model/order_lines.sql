-- uses: fact_orders
SELECT *, (price + freight_value)::DECIMAL(11, 2) AS item_total
FROM raw_order_items JOIN fact_orders USING (order_id)
