WITH items AS (
    SELECT ifnull(price + freight_value, 0) AS amount,
           (SELECT count() FROM raw_orders AS o WHERE o.order_id = i.order_id) AS a,
           (SELECT count() FROM raw_sellers AS s WHERE s.seller_id = i.seller_id) AS b
    FROM raw_order_items AS i
), steps AS (
    SELECT unnest(['raw', 'no_order', 'repeated_order', 'fact', 'no_seller', 'repeated_seller',
                   'mart']) AS step
), weighted AS (
    SELECT step, amount, CASE step
        WHEN 'raw' THEN (a IS NOT NULL)::INT
        WHEN 'no_order' THEN if(a = 0, -1, 0)
        WHEN 'repeated_order' THEN if(a > 1, a - 1, 0)
        WHEN 'fact' THEN a
        WHEN 'no_seller' THEN if(b = 0, -a, 0)
        WHEN 'repeated_seller' THEN if(b > 1, a * (b - 1), 0)
        WHEN 'mart' THEN a * b END AS weight
    FROM steps LEFT JOIN items ON true
)
SELECT step, ifnull(sum(weight), 0)::BIGINT AS line_count,
       ifnull(sum(weight * amount), 0)::DECIMAL(20, 2) AS revenue
FROM weighted GROUP BY ALL
