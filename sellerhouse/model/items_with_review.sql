-- uses: fact_order_items, fact_reviews
SELECT fact_order_items.*, review_score
FROM fact_order_items LEFT JOIN fact_reviews USING (order_id)
