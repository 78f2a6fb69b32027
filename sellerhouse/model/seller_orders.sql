-- uses: merged_orders
SELECT DISTINCT seller_id, merged_orders.*
FROM raw_order_items JOIN merged_orders USING (order_id) WHERE seller_id IS NOT NULL
