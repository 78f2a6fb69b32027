-- uses: raw_columns
WITH keys AS (
    SELECT 'raw_orders' AS table_name, order_id IS NULL AS missing, count() AS copies,
           count(DISTINCT t) AS versions
    FROM raw_orders AS t GROUP BY order_id
    UNION ALL
    SELECT 'raw_order_items', order_id IS NULL OR order_item_id IS NULL, count(), count(DISTINCT t)
    FROM raw_order_items AS t GROUP BY order_id, order_item_id
    UNION ALL
    SELECT 'raw_payments', order_id IS NULL OR payment_sequential IS NULL, count(),
           count(DISTINCT t)
    FROM raw_payments AS t GROUP BY order_id, payment_sequential
    UNION ALL
    SELECT 'raw_reviews', review_id IS NULL, count(), count(DISTINCT t)
    FROM raw_reviews AS t GROUP BY review_id
    UNION ALL
    SELECT 'raw_customers', customer_id IS NULL, count(), count(DISTINCT t)
    FROM raw_customers AS t GROUP BY customer_id
    UNION ALL
    SELECT 'raw_sellers', seller_id IS NULL, count(), count(DISTINCT t)
    FROM raw_sellers AS t GROUP BY seller_id
    UNION ALL
    SELECT 'raw_products', product_id IS NULL, count(), count(DISTINCT t)
    FROM raw_products AS t GROUP BY product_id
    UNION ALL
    SELECT 'raw_category_translation', product_category_name IS NULL, count(), count(DISTINCT t)
    FROM raw_category_translation AS t GROUP BY product_category_name
)
SELECT table_name, ifnull(sum(copies), 0)::BIGINT AS row_count,
       ifnull(sum(copies) FILTER (missing), 0)::BIGINT AS null_key_rows,
       count() FILTER (NOT missing) AS distinct_keys, row_count - distinct_keys AS duplicate_rows,
       count() FILTER (NOT missing AND copies > 1) AS repeated_keys,
       count() FILTER (NOT missing AND versions > 1) AS conflicting_keys
FROM (SELECT DISTINCT table_name FROM raw_columns) LEFT JOIN keys USING (table_name)
GROUP BY table_name
