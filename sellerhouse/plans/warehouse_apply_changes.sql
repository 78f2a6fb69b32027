-- uses: fact_orders_upsert, winning_updates, fact_reviews
WITH removed AS (
    SELECT order_id FROM order_deletes LEFT JOIN winning_updates AS won USING (order_id)
    WHERE (won.changed_at > order_deletes.changed_at) IS NOT TRUE
), orders AS (
    FROM fact_orders_upsert ANTI JOIN removed USING (order_id)
), items AS (
    FROM raw_order_items ANTI JOIN order_item_updates USING (order_id, order_item_id)
    UNION ALL BY NAME
    FROM (
        SELECT DISTINCT ON (order_id, order_item_id) * FROM order_item_updates
        ORDER BY changed_at DESC, item_update_id DESC
    ) WHERE NOT is_deleted
)
SELECT seller_id, seller_state, seller_city, count(DISTINCT order_id) AS order_count,
       sum(price + freight_value)::DECIMAL(20, 2) AS total_revenue, avg(price) AS avg_item_price,
       count() FILTER (delivered_on_time) / count() AS on_time_rate,
       avg(delivery_delay_days) AS avg_delay_days, avg(review_score) AS avg_review_score
FROM items JOIN orders USING (order_id) JOIN raw_sellers USING (seller_id)
LEFT JOIN fact_reviews USING (order_id)
GROUP BY ALL
