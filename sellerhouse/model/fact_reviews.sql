SELECT DISTINCT ON (order_id) order_id, review_score, review_creation_date
FROM raw_reviews
ORDER BY review_creation_date DESC NULLS LAST, review_score DESC NULLS LAST
