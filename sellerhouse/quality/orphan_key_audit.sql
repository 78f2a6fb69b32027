-- uses: order_lines
WITH links AS (
    SELECT 'line_seller' AS relation, seller_id AS id,
           seller_id IN (SELECT seller_id FROM raw_sellers) IS TRUE AS known FROM order_lines
    UNION ALL SELECT 'line_product', product_id,
           product_id IN (SELECT product_id FROM raw_products) IS TRUE FROM order_lines
    UNION ALL SELECT 'order_customer', customer_id,
           customer_id IN (SELECT customer_id FROM raw_customers) IS TRUE FROM raw_orders
    UNION ALL SELECT 'item_order', order_id,
           order_id IN (SELECT order_id FROM raw_orders) IS TRUE FROM raw_order_items
    UNION ALL SELECT 'payment_order', order_id,
           order_id IN (SELECT order_id FROM raw_orders) IS TRUE FROM raw_payments
    UNION ALL SELECT 'review_order', order_id,
           order_id IN (SELECT order_id FROM raw_orders) IS TRUE FROM raw_reviews
), relations AS (
    SELECT unnest(['line_seller', 'line_product', 'order_customer', 'item_order', 'payment_order',
                   'review_order']) AS relation
)
SELECT relation, count(known) AS child_rows, count() FILTER (NOT known) AS orphan_rows,
       count(known) - count(id) AS null_key_rows,
       count(DISTINCT id) FILTER (NOT known) AS orphan_keys
FROM relations LEFT JOIN links USING (relation) GROUP BY relation
