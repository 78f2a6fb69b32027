-- uses: fact_order_items
FROM fact_order_items
