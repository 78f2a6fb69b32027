-- uses: order_lines
WITH sizes AS (
    SELECT 'seller_id' AS key_column, seller_id AS id, count() AS size FROM order_lines GROUP BY ALL
    UNION ALL SELECT 'order_id', order_id, count() FROM order_lines GROUP BY ALL
    UNION ALL SELECT 'product_id', product_id, count() FROM order_lines GROUP BY ALL
    UNION ALL SELECT 'purchase_date', purchase_date::VARCHAR, count() FROM order_lines GROUP BY ALL
), placed AS (
    SELECT *, count() OVER (PARTITION BY key_column ORDER BY size) AS not_larger,
           count() OVER (PARTITION BY key_column) AS all_groups
    FROM sizes
)
SELECT key_column, count(size) AS group_count, first(id ORDER BY size DESC, id) AS heaviest_value,
       max(size) AS heaviest_rows, max(size) / sum(size) AS heaviest_share,
       min(size) FILTER (2 * not_larger >= all_groups) AS median_rows,
       min(size) FILTER (100 * not_larger >= 99 * all_groups) AS p99_rows
FROM (SELECT unnest(['seller_id', 'order_id', 'product_id', 'purchase_date']) AS key_column)
LEFT JOIN placed USING (key_column) GROUP BY key_column
