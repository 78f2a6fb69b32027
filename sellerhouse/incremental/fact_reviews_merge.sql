-- uses: fact_reviews
WITH earlier AS (
    SELECT DISTINCT ON (order_id) *, true AS was_stored FROM raw_reviews
    WHERE review_answer_timestamp < TIMESTAMP '2018-07-01'
    ORDER BY review_creation_date DESC, review_score DESC
)
SELECT latest.*, earlier.review_score AS previous_score,
       CASE WHEN was_stored IS NULL THEN 'insert'
            WHEN latest.review_score IS DISTINCT FROM earlier.review_score
                 OR latest.review_creation_date IS DISTINCT FROM earlier.review_creation_date
            THEN 'update'
            ELSE 'keep' END AS action
FROM fact_reviews AS latest LEFT JOIN earlier ON earlier.order_id IS NOT DISTINCT
FROM latest.order_id
