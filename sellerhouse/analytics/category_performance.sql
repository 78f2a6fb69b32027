-- uses: items_with_review, one_row_per_product
WITH english AS (
    SELECT product_category_name AS category, min(product_category_name_english) AS english_name
    FROM raw_category_translation GROUP BY ALL
)
SELECT ifnull(english_name, category) AS category_english, count() AS line_count,
       count(DISTINCT order_id) AS order_count, sum(item_total)::DECIMAL(20, 2) AS revenue,
       avg(freight_value) AS avg_freight,
       count() FILTER (delivered_on_time) / count() AS on_time_rate,
       avg(review_score) AS avg_review_score
FROM items_with_review LEFT JOIN one_row_per_product USING (product_id)
LEFT JOIN english USING (category)
GROUP BY ALL
