-- uses: dim_seller, dim_product, dim_customer, dim_date, fact_orders, fact_order_items
-- uses: fact_reviews, fact_payments, seller_kpis
SELECT table_name, 1 AS built_in_run, row_count, distinct_keys, money::DECIMAL(20, 2) AS money_total
FROM (
    SELECT 'dim_seller', count(), count(DISTINCT seller_id), NULL FROM dim_seller
    UNION ALL SELECT 'dim_product', count(), count(DISTINCT product_id), NULL FROM dim_product
    UNION ALL SELECT 'dim_customer', count(), count(DISTINCT customer_id), NULL FROM dim_customer
    UNION ALL SELECT 'dim_date', count(), count(DISTINCT date_key), NULL FROM dim_date
    UNION ALL SELECT 'fact_orders', count(), count(DISTINCT order_id), NULL FROM fact_orders
    UNION ALL SELECT 'fact_order_items', count(), count(DISTINCT order_id), sum(item_total)
              FROM fact_order_items
    UNION ALL SELECT 'fact_reviews', count(), count(DISTINCT order_id), NULL FROM fact_reviews
    UNION ALL SELECT 'fact_payments', count(), count(DISTINCT order_id), sum(total_payment_value)
              FROM fact_payments
    UNION ALL SELECT 'seller_kpis', count(), count(DISTINCT seller_id), sum(total_revenue)
              FROM seller_kpis
) AS staged (table_name, row_count, distinct_keys, money)
