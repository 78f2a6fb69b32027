WITH medians AS (
    SELECT product_id, list(price ORDER BY price)[(count() + 1) // 2] AS median_price
    FROM raw_order_items WHERE price > 0 GROUP BY product_id HAVING count() >= 5
)
SELECT order_id, order_item_id, product_id, seller_id, price, median_price,
       if(price > median_price, 'high', 'low') AS direction
FROM raw_order_items JOIN medians USING (product_id)
WHERE price >= 5 * median_price OR 5 * price <= median_price
