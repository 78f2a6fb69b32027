-- uses: items_with_seller
SELECT CASE grouping(seller_state, purchase_month)
           WHEN 0 THEN 'state_month' WHEN 1 THEN 'state' WHEN 2 THEN 'month' ELSE 'total'
       END AS level,
       seller_state, purchase_month, count() AS line_count, count(DISTINCT order_id) AS order_count,
       sum(item_total)::DECIMAL(20, 2) AS revenue,
       avg((delivered_on_time IS TRUE)::INT) AS on_time_rate,
       avg(delivery_delay_days) AS avg_delay_days
FROM (SELECT *, date_trunc('month', purchase_date)::DATE AS purchase_month FROM items_with_seller)
GROUP BY CUBE (seller_state, purchase_month) HAVING count() > 0
