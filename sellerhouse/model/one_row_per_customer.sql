SELECT customer_id, min(customer_unique_id) AS buyer, min(customer_state) AS customer_state,
       min(customer_zip_code_prefix) AS customer_prefix
FROM raw_customers GROUP BY ALL
