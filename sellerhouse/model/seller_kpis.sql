-- uses: items_with_review
SELECT seller_id, seller_state, seller_city, count(DISTINCT order_id) AS order_count,
       sum(item_total)::DECIMAL(20, 2) AS total_revenue, avg(price) AS avg_item_price,
       count() FILTER (delivered_on_time) / count() AS on_time_rate,
       avg(delivery_delay_days) AS avg_delay_days, avg(review_score) AS avg_review_score
FROM items_with_review JOIN raw_sellers USING (seller_id)
GROUP BY ALL
