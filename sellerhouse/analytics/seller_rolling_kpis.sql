-- uses: order_lines
SELECT DISTINCT seller_id, purchase_date,
       count() OVER (PARTITION BY seller_id, purchase_date) AS day_lines,
       count() OVER recent AS lines_30d,
       (sum(item_total) OVER recent)::DECIMAL(20, 2) AS revenue_30d,
       count() FILTER (delivered_on_time) OVER recent / count() OVER recent AS on_time_rate_30d
FROM order_lines WHERE seller_id IS NOT NULL AND purchase_date IS NOT NULL
WINDOW recent AS (PARTITION BY seller_id ORDER BY purchase_date RANGE INTERVAL 29 DAYS PRECEDING)
