-- uses: merged_orders
WITH methods AS (
    SELECT date_trunc('month', purchased_at)::DATE AS purchase_month,
           lower(trim(payment_type, ' ')) AS payment_method, count() AS payment_rows,
           count(DISTINCT order_id) AS order_count,
           ifnull(sum(payment_value), 0)::DECIMAL(20, 2) AS paid,
           avg(payment_installments) FILTER (payment_installments >= 1) AS avg_installments
    FROM raw_payments JOIN merged_orders USING (order_id) WHERE purchased_at IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (avg_installments),
       paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY purchase_month), 0) AS paid_share,
       avg_installments
FROM methods
