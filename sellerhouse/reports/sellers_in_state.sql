FROM raw_sellers WHERE seller_state = 'SP'
