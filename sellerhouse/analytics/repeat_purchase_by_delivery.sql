-- uses: merged_orders, one_row_per_customer
WITH bought AS (
    FROM merged_orders JOIN one_row_per_customer USING (customer_id)
    WHERE buyer IS NOT NULL AND purchased_at IS NOT NULL
), buyers AS (
    SELECT date_trunc('month', purchased_at)::DATE AS first_month,
           CASE WHEN delivered_at IS NULL OR promised_at IS NULL THEN 'unknown'
                WHEN delivered_at <= promised_at THEN 'on_time' ELSE 'late' END AS first_delivery,
           EXISTS (
               FROM bought AS later WHERE later.buyer = opening.buyer
               AND later.purchased_at::DATE - opening.purchased_at::DATE BETWEEN 1 AND 180
           ) AS came_back
    FROM (SELECT DISTINCT ON (buyer) * FROM bought ORDER BY purchased_at, order_id) AS opening
)
SELECT first_month, first_delivery, count() AS buyer_count,
       count() FILTER (came_back) AS returning_buyers, avg(came_back::INT) AS return_rate
FROM buyers GROUP BY ALL
