WITH contents AS (
    SELECT DISTINCT order_id, product_id FROM raw_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), counted AS (SELECT *, count() OVER (PARTITION BY product_id) AS holders FROM contents)
SELECT a.product_id AS product_a, b.product_id AS product_b, count() AS pair_orders,
       a.holders AS orders_a, b.holders AS orders_b,
       count() * (SELECT count(DISTINCT order_id) FROM contents) / (a.holders * b.holders) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders HAVING count() >= 2
