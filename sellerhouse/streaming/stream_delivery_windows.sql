WITH placed AS (
    SELECT *, order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AS delivery,
           time_bucket(INTERVAL 6 HOURS, changed_at) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM (SELECT DISTINCT * FROM order_updates)
)
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, count() AS update_count,
       count() FILTER (delivery) AS delivery_count,
       avg(((order_delivered_customer_date <= order_estimated_delivery_date) IS TRUE)::INT)
           FILTER (delivery) AS on_time_rate
FROM placed GROUP BY ALL
