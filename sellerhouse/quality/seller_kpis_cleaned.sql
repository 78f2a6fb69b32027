-- uses: orders_deduplicate, seller_kpis
WITH sellers AS (
    SELECT DISTINCT ON (seller_id) * FROM raw_sellers ORDER BY seller_state, seller_city
), scores AS (
    SELECT DISTINCT ON (order_id) * FROM raw_reviews WHERE review_score BETWEEN 1 AND 5
    ORDER BY review_creation_date DESC, review_score DESC
), cleaned AS (
    SELECT seller_id, seller_state, seller_city, count(DISTINCT order_id) AS order_count,
           sum(price + freight_value)::DECIMAL(20, 2) AS total_revenue,
           avg(price) AS avg_item_price,
           count() FILTER (order_delivered_customer_date <= order_estimated_delivery_date) / count()
               AS on_time_rate,
           avg(order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)
               AS avg_delay_days,
           avg(review_score) AS avg_review_score
    FROM (SELECT DISTINCT * FROM raw_order_items) JOIN orders_deduplicate USING (order_id)
    JOIN sellers USING (seller_id) LEFT JOIN scores USING (order_id)
    GROUP BY ALL
), usual AS (SELECT seller_id, sum(total_revenue) AS reported FROM seller_kpis GROUP BY ALL)
SELECT cleaned.*, (reported - total_revenue)::DECIMAL(20, 2) AS overstated_revenue
FROM cleaned JOIN usual USING (seller_id)
