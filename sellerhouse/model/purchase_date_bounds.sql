-- uses: fact_orders
SELECT min(purchase_date) AS first_day, max(purchase_date) AS last_day FROM fact_orders
