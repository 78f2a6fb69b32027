-- uses: order_lines
WITH dated AS (
    SELECT seller_id, item_total, purchase_date,
           date_trunc('month', min(purchase_date) OVER (PARTITION BY seller_id))::DATE
               AS cohort_month,
           datediff('month', cohort_month, purchase_date) AS month_offset
    FROM order_lines WHERE seller_id IS NOT NULL AND purchase_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT seller_id) AS cohort_size,
           (SELECT max(purchase_date) FROM dated) AS last_sale
    FROM dated GROUP BY cohort_month
), grid AS (
    SELECT *, unnest(range(1 + datediff('month', cohort_month, last_sale))) AS month_offset
    FROM cohorts
)
SELECT cohort_month, month_offset::INT AS month_offset, cohort_size,
       count(DISTINCT seller_id) AS active_sellers, active_sellers / cohort_size AS retention,
       ifnull(sum(item_total), 0)::DECIMAL(20, 2) AS revenue
FROM grid LEFT JOIN dated USING (cohort_month, month_offset)
GROUP BY cohort_month, month_offset, cohort_size
