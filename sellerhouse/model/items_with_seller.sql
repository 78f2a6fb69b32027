-- uses: fact_order_items
SELECT fact_order_items.*, seller_state, seller_city
FROM fact_order_items JOIN raw_sellers USING (seller_id)
