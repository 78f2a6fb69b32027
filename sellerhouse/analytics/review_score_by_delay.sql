-- uses: fact_orders, fact_reviews
SELECT delivery_delay_days, count() AS order_count, count(review_score) AS scored_count,
       avg(review_score) AS avg_review_score,
       count() FILTER (review_score <= 2) / nullif(count(review_score), 0) AS low_score_rate
FROM fact_orders LEFT JOIN fact_reviews USING (order_id) GROUP BY ALL
