FROM raw_customers
