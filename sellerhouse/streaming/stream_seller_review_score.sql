-- uses: fact_reviews
SELECT seller_id, count() AS scored_lines, avg(review_score) AS avg_review_score,
       count() FILTER (review_score <= 2) AS low_score_lines
FROM raw_order_items JOIN fact_reviews USING (order_id)
WHERE seller_id IS NOT NULL AND review_score IS NOT NULL GROUP BY ALL
