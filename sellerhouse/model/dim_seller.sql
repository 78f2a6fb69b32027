FROM raw_sellers
