-- uses: order_lines, one_row_per_product
WITH earners AS (
    SELECT category, seller_id, sum(item_total)::DECIMAL(20, 2) AS revenue
    FROM order_lines JOIN one_row_per_product USING (product_id)
    WHERE category IS NOT NULL AND seller_id IS NOT NULL GROUP BY ALL HAVING revenue > 0
), shares AS (
    SELECT *, revenue::DOUBLE / sum(revenue) OVER (PARTITION BY category) AS revenue_share
    FROM earners
)
SELECT category, (row_number() OVER (market ORDER BY revenue DESC, seller_id))::INT AS position,
       seller_id, revenue, revenue_share, count() OVER market AS seller_count,
       sum(revenue_share * revenue_share) OVER market AS concentration
FROM shares WINDOW market AS (PARTITION BY category) QUALIFY position <= 3
