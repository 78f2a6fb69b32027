-- uses: raw_row_counts, duplicate_keys, star_row_counts, orphan_sellers, orphan_products
SELECT 'raw_rows' AS section, table_name AS item, row_count AS amount FROM raw_row_counts
UNION ALL SELECT 'duplicate_keys', * FROM duplicate_keys
UNION ALL SELECT 'star_rows', * FROM star_row_counts
UNION ALL SELECT 'orphan_lines', 'dim_seller', orphan_rows FROM orphan_sellers
UNION ALL SELECT 'orphan_lines', 'dim_product', orphan_rows FROM orphan_products
