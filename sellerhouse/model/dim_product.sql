SELECT product_id, product_category_name,
       ifnull(product_category_name_english, product_category_name) AS category_english,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM raw_products LEFT JOIN raw_category_translation USING (product_category_name)
