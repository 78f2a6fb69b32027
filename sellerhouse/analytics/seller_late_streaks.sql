-- uses: seller_orders
WITH numbered AS (
    SELECT *, delivered_at > promised_at AS late,
           row_number() OVER (PARTITION BY seller_id ORDER BY purchased_at, order_id)
           - row_number() OVER (PARTITION BY seller_id, late ORDER BY purchased_at, order_id) AS run
    FROM seller_orders WHERE purchased_at IS NOT NULL AND late IS NOT NULL
)
SELECT seller_id, first(order_id ORDER BY purchased_at, order_id) AS first_order_id,
       min(purchased_at) AS started_at, max(purchased_at) AS ended_at, count() AS order_count,
       max(delivered_at::DATE - promised_at::DATE)::INT AS max_delay_days
FROM numbered WHERE late GROUP BY seller_id, run HAVING count() >= 3
