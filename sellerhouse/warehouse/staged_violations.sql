-- One row per staged row, with the rules it breaks. A number overflows from half a unit below the
-- first value that its type cannot hold.
-- uses: dim_seller, dim_product, dim_customer, fact_orders, fact_order_items, fact_reviews
-- uses: fact_payments, seller_kpis
SELECT 'dim_seller' AS table_name, seller_id AS row_key, [
    if(seller_id IS NULL, 'seller_id null_key', NULL),
    if(length(seller_id) > 64, 'seller_id too_long', NULL),
    if(length(seller_zip_code_prefix) > 16, 'seller_zip_code_prefix too_long', NULL),
    if(length(seller_city) > 128, 'seller_city too_long', NULL),
    if(length(seller_state) > 4, 'seller_state too_long', NULL)
] AS broken FROM dim_seller
UNION ALL SELECT 'dim_product', product_id, [
    if(product_id IS NULL, 'product_id null_key', NULL),
    if(length(product_id) > 64, 'product_id too_long', NULL),
    if(length(product_category_name) > 128, 'product_category_name too_long', NULL),
    if(length(category_english) > 128, 'category_english too_long', NULL)
] FROM dim_product
UNION ALL SELECT 'dim_customer', customer_id, [
    if(customer_id IS NULL, 'customer_id null_key', NULL),
    if(length(customer_id) > 64, 'customer_id too_long', NULL),
    if(length(customer_unique_id) > 64, 'customer_unique_id too_long', NULL),
    if(length(customer_zip_code_prefix) > 16, 'customer_zip_code_prefix too_long', NULL),
    if(length(customer_city) > 128, 'customer_city too_long', NULL),
    if(length(customer_state) > 4, 'customer_state too_long', NULL)
] FROM dim_customer
UNION ALL SELECT 'fact_orders', order_id, [
    if(order_id IS NULL, 'order_id null_key', NULL),
    if(length(order_id) > 64, 'order_id too_long', NULL),
    if(length(customer_id) > 64, 'customer_id too_long', NULL),
    if(length(order_status) > 32, 'order_status too_long', NULL)
] FROM fact_orders
UNION ALL SELECT 'fact_order_items', order_id, [
    if(length(order_id) > 64, 'order_id too_long', NULL),
    if(length(product_id) > 64, 'product_id too_long', NULL),
    if(length(seller_id) > 64, 'seller_id too_long', NULL),
    if(abs(item_total) >= 1e8, 'item_total overflow', NULL)
] FROM fact_order_items
UNION ALL SELECT 'fact_reviews', order_id, [
    if(order_id IS NULL, 'order_id null_key', NULL),
    if(length(order_id) > 64, 'order_id too_long', NULL)
] FROM fact_reviews
UNION ALL SELECT 'fact_payments', order_id, [
    if(order_id IS NULL, 'order_id null_key', NULL),
    if(length(order_id) > 64, 'order_id too_long', NULL),
    if(abs(total_payment_value) >= 1e10, 'total_payment_value overflow', NULL),
    if(payment_row_count >= 2 ** 31, 'payment_row_count overflow', NULL)
] FROM fact_payments
UNION ALL SELECT 'seller_kpis', seller_id, [
    if(length(seller_id) > 64, 'seller_id too_long', NULL),
    if(length(seller_state) > 4, 'seller_state too_long', NULL),
    if(length(seller_city) > 128, 'seller_city too_long', NULL),
    if(order_count >= 2 ** 31, 'order_count overflow', NULL),
    if(abs(total_revenue) >= 1e12, 'total_revenue overflow', NULL),
    if(abs(avg_item_price) >= 99999999.995, 'avg_item_price overflow', NULL),
    if(abs(avg_delay_days) >= 999999.995, 'avg_delay_days overflow', NULL),
    if(abs(avg_review_score) >= 99.995, 'avg_review_score overflow', NULL)
] FROM seller_kpis
