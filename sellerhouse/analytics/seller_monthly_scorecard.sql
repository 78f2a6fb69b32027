-- uses: items_with_review
WITH monthly AS (
    SELECT seller_id, date_trunc('month', purchase_date)::DATE AS purchase_month,
           count(DISTINCT order_id) AS order_count, sum(item_total)::DECIMAL(20, 2) AS revenue,
           count() FILTER (delivered_on_time) / count() AS on_time_rate,
           avg(review_score) AS avg_review_score
    FROM items_with_review WHERE seller_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY ALL
)
SELECT this.*, (this.revenue - earlier.revenue)::DECIMAL(20, 2) AS revenue_change
FROM monthly AS this LEFT JOIN monthly AS earlier
    ON earlier.seller_id = this.seller_id
    AND earlier.purchase_month + INTERVAL 1 MONTH = this.purchase_month
