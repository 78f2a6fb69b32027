-- uses: dim_seller, dim_product, dim_customer, dim_date, fact_orders, fact_order_items
-- uses: fact_reviews, fact_payments, seller_kpis
WITH layouts (table_name, distribution, distribution_key, sort_key) AS (
    VALUES ('dim_seller', 'replicated', NULL, 'seller_id'),
           ('dim_product', 'replicated', NULL, 'product_id'),
           ('dim_customer', 'replicated', NULL, 'customer_id'),
           ('dim_date', 'replicated', NULL, 'date_key'),
           ('fact_orders', 'hash', 'order_id', 'purchase_date'),
           ('fact_order_items', 'hash', 'seller_id', 'purchase_date'),
           ('fact_reviews', 'hash', 'order_id', 'review_creation_date'),
           ('fact_payments', 'hash', 'order_id', 'order_id'),
           ('seller_kpis', 'replicated', NULL, 'total_revenue')
), sorted_on (stored_in, sort_value) AS (
    SELECT 'dim_seller', seller_id FROM dim_seller
    UNION ALL SELECT 'dim_product', product_id FROM dim_product
    UNION ALL SELECT 'dim_customer', customer_id FROM dim_customer
    UNION ALL SELECT 'dim_date', date_key::VARCHAR FROM dim_date
    UNION ALL SELECT 'fact_orders', purchase_date::VARCHAR FROM fact_orders
    UNION ALL SELECT 'fact_order_items', purchase_date::VARCHAR FROM fact_order_items
    UNION ALL SELECT 'fact_reviews', review_creation_date::VARCHAR FROM fact_reviews
    UNION ALL SELECT 'fact_payments', order_id FROM fact_payments
    UNION ALL SELECT 'seller_kpis', total_revenue::VARCHAR FROM seller_kpis
)
SELECT layouts.*, count(stored_in) AS row_count, count(DISTINCT sort_value) AS sort_key_values,
       count(stored_in) - count(sort_value) AS sort_key_nulls
FROM layouts LEFT JOIN sorted_on ON stored_in = table_name GROUP BY ALL
