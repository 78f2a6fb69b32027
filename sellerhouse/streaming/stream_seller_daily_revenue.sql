-- uses: order_lines
SELECT seller_id, purchase_date, count() AS line_count, sum(item_total)::DECIMAL(20, 2) AS revenue,
       count() FILTER (delivered_on_time) AS on_time_lines
FROM order_lines GROUP BY ALL
