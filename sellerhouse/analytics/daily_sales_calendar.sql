-- uses: dim_date, fact_orders, order_lines
WITH daily AS (
    SELECT date_key, day_of_week,
           (SELECT count(DISTINCT order_id) FROM fact_orders WHERE purchase_date = date_key)
               AS order_count,
           ifnull((SELECT sum(item_total) FROM order_lines WHERE purchase_date = date_key), 0)
               ::DECIMAL(20, 2) AS revenue
    FROM dim_date
)
SELECT *, (sum(revenue) OVER (ORDER BY date_key ROWS 6 PRECEDING))::DECIMAL(20, 2) AS revenue_7d,
       (sum(revenue) OVER (ORDER BY date_key))::DECIMAL(20, 2) AS revenue_to_date
FROM daily
