SELECT product_id, min(product_category_name) AS category, min(product_weight_g) AS weight
FROM raw_products GROUP BY ALL
