WITH spelled AS (
    SELECT 'raw_orders' AS table_name, COLUMNS(*)::VARCHAR FROM raw_orders
    UNION ALL BY NAME SELECT 'raw_order_items' AS table_name, COLUMNS(*)::VARCHAR
    FROM raw_order_items
    UNION ALL BY NAME SELECT 'raw_payments' AS table_name, COLUMNS(*)::VARCHAR FROM raw_payments
    UNION ALL BY NAME SELECT 'raw_reviews' AS table_name, COLUMNS(*)::VARCHAR FROM raw_reviews
    UNION ALL BY NAME SELECT 'raw_customers' AS table_name, COLUMNS(*)::VARCHAR FROM raw_customers
    UNION ALL BY NAME SELECT 'raw_sellers' AS table_name, COLUMNS(*)::VARCHAR FROM raw_sellers
    UNION ALL BY NAME SELECT 'raw_products' AS table_name, COLUMNS(*)::VARCHAR FROM raw_products
    UNION ALL BY NAME
    SELECT 'raw_category_translation' AS table_name, COLUMNS(*)::VARCHAR
    FROM raw_category_translation
)
FROM spelled UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
