-- uses: order_lines
WITH judged AS (
    SELECT seller_id, order_delivered_customer_date > order_estimated_delivery_date AS late,
           (epoch_us(order_delivered_carrier_date) - epoch_us(shipping_limit_date)) / 3.6e9
               AS hours_over
    FROM order_lines WHERE seller_id IS NOT NULL AND hours_over IS NOT NULL
)
SELECT seller_id, count() AS judged_lines, count() FILTER (hours_over > 0) AS missed_lines,
       count() FILTER (hours_over <= 0) / count() AS compliance_rate,
       avg(hours_over) FILTER (hours_over > 0) AS avg_hours_over,
       count() FILTER (late AND hours_over > 0) AS late_after_miss,
       count() FILTER (late AND hours_over <= 0) AS late_in_transit
FROM judged GROUP BY ALL
