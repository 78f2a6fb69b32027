-- uses: seller_kpis
WITH asked AS (
    SELECT request_id, ifnull(row_limit, 10) AS wanted, ifnull(sort_by, 'total_revenue') AS measure
    FROM report_requests WHERE route = 'top' AND wanted BETWEEN 0 AND 100
), measured AS (
    SELECT *,
           unnest(['order_count', 'total_revenue', 'on_time_rate', 'avg_review_score']) AS measure,
           unnest([order_count, total_revenue, on_time_rate, avg_review_score]::DOUBLE[]) AS amount
    FROM seller_kpis
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY measure ORDER BY amount DESC, seller_id, seller_state, seller_city
    ) AS place
    FROM measured
)
SELECT request_id, place::INT AS position, seller_id, seller_state, seller_city, order_count,
       total_revenue, on_time_rate, avg_review_score
FROM asked JOIN ranked USING (measure) WHERE place <= wanted
