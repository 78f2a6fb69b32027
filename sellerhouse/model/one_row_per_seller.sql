SELECT seller_id, min(seller_state) AS seller_state, min(seller_zip_code_prefix) AS seller_prefix
FROM raw_sellers GROUP BY ALL
