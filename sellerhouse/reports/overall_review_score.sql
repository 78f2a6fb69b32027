-- uses: fact_reviews
SELECT avg(review_score) AS avg_review_score FROM fact_reviews
