-- uses: order_lines
WITH earners AS (
    SELECT seller_id, sum(item_total)::DECIMAL(20, 2) AS revenue
    FROM order_lines WHERE seller_id IS NOT NULL GROUP BY ALL HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER largest AS position, sum(revenue) OVER largest AS so_far,
           sum(revenue) OVER () AS total
    FROM earners WINDOW largest AS (ORDER BY revenue DESC, seller_id)
)
SELECT seller_id, position, revenue, revenue::DOUBLE / total AS revenue_share,
       so_far::DOUBLE / total AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * total THEN 'A'
            WHEN so_far - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS tier
FROM ranked
