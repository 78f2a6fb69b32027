-- uses: seller_kpis, fact_orders_upsert, fact_reviews
WITH rebuilt AS (
    SELECT seller_id, seller_state, seller_city, count(DISTINCT order_id) AS order_count,
           sum(price + freight_value)::DECIMAL(20, 2) AS total_revenue,
           avg(price) AS avg_item_price,
           count() FILTER (delivered_on_time) / count() AS on_time_rate,
           avg(delivery_delay_days) AS avg_delay_days, avg(review_score) AS avg_review_score,
           count(update_id) > 0 AS touched
    FROM raw_order_items JOIN fact_orders_upsert USING (order_id) JOIN raw_sellers USING (seller_id)
    LEFT JOIN fact_reviews USING (order_id)
    GROUP BY ALL
)
SELECT rebuilt.*, earlier.order_count AS previous_order_count,
       earlier.total_revenue AS previous_revenue, earlier.on_time_rate AS previous_on_time_rate
FROM rebuilt LEFT JOIN seller_kpis AS earlier
    ON earlier.seller_id = rebuilt.seller_id
    AND earlier.seller_state IS NOT DISTINCT FROM rebuilt.seller_state
    AND earlier.seller_city IS NOT DISTINCT FROM rebuilt.seller_city
